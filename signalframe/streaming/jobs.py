"""Streaming jobs. Each takes a stream and an output directory, and returns its output table when the stream ends.

Offsets and state are checkpointed under ``<output>/progress``, and every write is an upsert by key, so a restart causes
no data loss or duplicates. Results do not depend on arrival order, batch sizes or duplicate deliveries.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numbers import is_valid_price
from signalframe.functions.trading import log_return
from signalframe.models.naive_bayes import GaussianNB
from signalframe.operators.backtest import METRICS, STRATEGY_KEYS, strategy_return
from signalframe.operators.crossover import (
    FAST,
    PRICE_PARTS,
    SLOW,
    with_averages_and_position,
)
from signalframe.operators.features import BIN_COLUMNS, LAG_COLUMNS, digitize_by_edges
from signalframe.operators.patterns import IS_FITTED
from signalframe.operators.periods import month_range_filter, published
from signalframe.operators.series import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BAR_VERSION_COLUMNS,
    HAS_BAR_KEY,
    quote_series,
    with_quote_names,
)
from signalframe.operators.submissions import market_returns, select_valid_positions
from signalframe.operators.universe import filter_to_universe
from signalframe.operators.windows import deduplicate_by_key
from signalframe.plans.files import unpacked
from signalframe.plans.model_store import fit_symbol_models
from signalframe.session import cached, materialize, new_scratch_path
from signalframe.sources.csv_files import CsvFolder
from signalframe.sources.folders import get_or_create_table
from signalframe.sources.keyed_table import MONTH_PARTITION_EXPR, KeyedTable
from signalframe.sources.quote_files import (
    CLOSE_PRECEDENCE,
    QUOTE_FILE_SUFFIX,
    read_quote_lines,
    deduplicate_closes,
)
from signalframe.sources.tables import SCHEMAS, read_table
from signalframe.streaming.runner import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    get_replay_batch_size,
    replay_table,
    run_stream,
    deduplicate_within_chunks,
)
from signalframe.streaming.series_state import (
    track_latest_prices,
    track_revised_windows,
)

# First date on which the live feed is scored. Models are fitted on data available before this date.
GO_LIVE_DATE = dt.date(2023, 1, 1)
# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def run_live_bars(
    quote_stream: DataFrame, universe: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest bars for symbols in ``universe``, and quarantine quotes without a symbol or date."""
    spark = quote_stream.sparkSession
    bars = KeyedTable(
        spark,
        f"{output}/bars",
        SCHEMAS["quotes"],
        BAR_KEY,
        order=BAR_VERSION_COLUMNS,
        section=MONTH_PARTITION_EXPR,
    )
    quarantine = KeyedTable(
        spark, f"{output}/quarantine", SCHEMAS["quotes"], ["quote_id"]
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        # Quotes with an incomplete bar key are also keyed by quote_id, so one pass deduplicates valid and invalid rows.
        quotes = batch.selectExpr("*", f"if({HAS_BAR_KEY}, NULL, quote_id) AS stray")
        with cached(
            deduplicate_by_key(
                quotes,
                [*BAR_KEY, "stray"],
                [*BAR_VERSION_COLUMNS, *BAR_VALUE_COLUMNS],
                BAR_VERSION_COLUMNS,
            )
        ) as latest:
            bars.upsert(filter_to_universe(latest.filter(HAS_BAR_KEY), universe))
            invalid_quotes = latest.filter(f"NOT ({HAS_BAR_KEY})")
            if not invalid_quotes.isEmpty():
                quarantine.upsert(invalid_quotes)

    run_stream(quote_stream, f"{output}/progress", upsert_batch, every)
    return bars.read().select("symbol", "quote_date", "quote_id", *BAR_VALUE_COLUMNS)


def run_live_files(
    spark: SparkSession,
    folder: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert close prices from the quote files that land in ``folder`` into one table. Invalid files are skipped.

    The stream only discovers files; they are read as in the batch jobs. Spark's file source ignores names that start
    with a dot or an underscore, so a periodic directory scan ingests those files.
    """
    schema = "symbol string, quote_date date, close_price double, file_name string, line_no bigint"
    closes = KeyedTable(
        spark,
        f"{output}/closes",
        schema,
        BAR_KEY,
        CLOSE_PRECEDENCE,
        F.min_by,
        MONTH_PARTITION_EXPR,
    )
    ingested_hidden_files = KeyedTable(
        spark, f"{output}/swept", "entry string, size bigint", ["entry"]
    )

    def upsert_batch(entries: DataFrame, _: int | None = None) -> None:
        closes.upsert(
            deduplicate_closes(read_quote_lines(CsvFolder(spark, folder, only=entries)))
        )

    def ingest_hidden_files() -> None:
        hidden_files = CsvFolder(spark, folder).entries.filter(
            F.col("entry").rlike("^[._]") & F.col("entry").endswith(QUOTE_FILE_SUFFIX)
        )
        new_files = hidden_files.join(
            ingested_hidden_files.read(), "entry", "left_anti"
        )
        if not new_files.isEmpty():
            upsert_batch(new_files)
            ingested_hidden_files.upsert(new_files)

    file_stream = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(folder)
    )
    entry_stream = file_stream.selectExpr(
        "substring_index(path, '/', -1) AS entry", "length AS size"
    )
    run_stream(
        entry_stream, f"{output}/progress", upsert_batch, every, ingest_hidden_files
    )
    return closes.read().drop("line_no")


def run_live_profile(
    quote_stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Count distinct quotes, symbols, late bars and invalid quotes per publication date.

    Streaming queries do not support distinct aggregations, so each quote is expanded into two events: one for its
    quote ID and one for its symbol on that date. The events are deduplicated and then counted.
    """
    quality_flags = {
        "n_late": F.expr("quote_date < date(published_at)"),
        "n_no_key": F.expr(f"NOT ({HAS_BAR_KEY})"),
        "n_bad_close": ~is_valid_price("close_price").eqNullSafe(True),
    }
    events = quote_stream.withColumns(quality_flags).selectExpr(
        "date(published_at) AS publish_date",
        *quality_flags,
        "stack(2, quote_id, NULL, NULL, symbol) AS (quote_id, symbol)",
    )
    event_key = ["publish_date", "quote_id", "symbol"]
    distinct_events = deduplicate_within_chunks(events, event_key).dropDuplicates(
        event_key
    )
    counts = distinct_events.groupBy("publish_date").agg(
        F.count("quote_id").alias("n_quotes"),
        F.count("symbol").alias("n_symbols"),
        *[
            F.expr(f"count_if(quote_id IS NOT NULL AND {flag}) AS {flag}")
            for flag in quality_flags
        ],
    )
    daily_profile = KeyedTable(
        quote_stream.sparkSession,
        f"{output}/days",
        _schema_ddl(counts),
        ["publish_date"],
    )
    run_stream(
        counts,
        f"{output}/progress",
        lambda batch, _: daily_profile.upsert(batch),
        every,
    )
    return daily_profile.read()


def run_live_crossover(
    quote_stream: DataFrame,
    output: str,
    fast: int = FAST,
    slow: int = SLOW,
    every: str | None = None,
) -> DataFrame:
    """Maintain each symbol's latest moving averages and crossover position; only changed symbols are written."""
    sum_exprs = [
        f"aggregate(slice(prices, 1, {n}), 0e0, (total, price) -> total + ({part_expr})) AS {part}_{n}"
        for part, part_expr in PRICE_PARTS.items()
        for n in (fast, slow)
    ]
    window_sums = track_latest_prices(quote_stream, slow).selectExpr(
        "*", "n_prices AS row_no", *sum_exprs
    )
    updates = with_averages_and_position(window_sums, fast, slow).selectExpr(
        "symbol",
        "n_prices",
        "date AS last_date",
        "get(prices, 0) AS close_price",
        "sma_fast",
        "sma_slow",
        "position",
    )
    signals = KeyedTable(
        quote_stream.sparkSession, f"{output}/signals", _schema_ddl(updates), ["symbol"]
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        signals.upsert(batch, delete_where="n_prices = 0")

    run_stream(updates, f"{output}/progress", upsert_batch, every)
    return signals.read()


def run_live_scoring(
    quote_stream: DataFrame,
    quotes: DataFrame,
    output: str,
    go_live: dt.date,
    every: str | None = None,
) -> DataFrame:
    """Score dates on or after ``go_live`` with naive Bayes models, rescoring them when quotes are corrected.

    The models and bin edges are fitted once, on the ``quotes`` available before that date, and are never refitted.
    """
    spark = quote_stream.sparkSession
    model = GaussianNB()

    def fit_models() -> DataFrame:
        training_quotes = published(quotes, before=go_live).filter(
            F.col("quote_date") < go_live
        )
        return fit_symbol_models(
            quote_series(training_quotes), {"gauss_nb": model}
        ).filter(IS_FITTED)

    models = get_or_create_table(spark, f"{output}/models", fit_models)
    return_cols = ["log_return", *LAG_COLUMNS]
    return_exprs = {
        name: log_return(F.col(f"price_{k}"), F.col(f"price_{k + 1}"))
        for k, name in enumerate(return_cols)
    }
    features = track_revised_windows(
        quote_stream, len(return_exprs) + 1, since=go_live
    ).withColumns(return_exprs)
    schema = "symbol string, quote_date date, position int, strategy_return double"
    scores = KeyedTable(
        spark, f"{output}/scores", schema, BAR_KEY, section=MONTH_PARTITION_EXPR
    )

    def score_batch(batch: DataFrame, _: int) -> None:
        predictions = model.predict(
            digitize_by_edges(batch.join(models, "symbol")), BIN_COLUMNS, "parameters"
        )
        updates = with_quote_names(
            predictions.withColumn("strategy_return", strategy_return())
        )
        scores.upsert(updates, delete_where="log_return IS NULL")

    run_stream(features, f"{output}/progress", score_batch, every)
    return scores.read()


def run_live_scoreboard(
    signal_stream: DataFrame, quotes: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain hit counts and mean daily growth per strategy and month, scoring signals against returns from ``quotes``.

    Each batch scores only new signals, reads returns only for their months, and increments the stored totals.
    Each row records the last batch ID applied to it, which makes batch retries idempotent.
    """
    spark = signal_stream.sparkSession
    signal_key = [*STRATEGY_KEYS, "date"]
    month_key = ["strategy", "month_start"]
    returns = get_or_create_table(
        spark,
        f"{output}/returns",
        lambda: market_returns(quote_series(quotes)).sortWithinPartitions("date"),
    )
    schema = "strategy string, month_start date, n_signals bigint, n_hits bigint, earned double, batch_no bigint"
    scoreboard = KeyedTable(spark, f"{output}/scoreboard", schema, month_key)
    agg_exprs = {
        "n_signals": F.count("*"),
        "n_hits": METRICS["n_hits"](),
        "earned": F.sum(strategy_return()),
    }

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        positions = materialize(batch)
        increments = (
            positions.join(
                returns.filter(month_range_filter(positions)).hint("merge"),
                ["symbol", "date"],
            )
            .groupBy(
                F.col("strat").alias("strategy"),
                F.trunc("date", "month").alias("month_start"),
            )
            .agg(*[expr.alias(f"new_{name}") for name, expr in agg_exprs.items()])
        )
        pending = increments.join(scoreboard.read(), month_key, "left").filter(
            f"coalesce(batch_no, -1) < {batch_id}"
        )
        sum_exprs = [
            f"coalesce({name}, 0) + new_{name} AS {name}" for name in agg_exprs
        ]
        scoreboard.upsert(
            pending.selectExpr(*month_key, *sum_exprs, f"{batch_id}L AS batch_no")
        )

    new_positions = select_valid_positions(signal_stream).dropDuplicates(signal_key)
    run_stream(new_positions, f"{output}/progress", update_totals, every)
    return scoreboard.read().selectExpr(
        *month_key, "n_signals", "n_hits", "exp(earned / n_signals) AS daily_growth"
    )


def stream_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote feed and return the stored bars for symbols in the universe."""
    universe = read_table(spark, data_dir, "universe")
    return run_live_bars(
        replay_table(spark, data_dir, "quotes"),
        universe,
        new_scratch_path(spark, "live-bars"),
    )


def stream_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all quote files and return the stored close prices."""
    files_per_batch = get_replay_batch_size(
        read_table(spark, data_dir, "quote_files").count()
    )
    landing_dir = unpacked(spark, data_dir, "quote_files").path
    return run_live_files(
        spark, landing_dir, new_scratch_path(spark, "live-files"), files_per_batch
    )


def stream_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote feed and return its daily data quality metrics."""
    return run_live_profile(
        replay_table(spark, data_dir, "quotes"), new_scratch_path(spark, "live-profile")
    )


def stream_sma_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote feed and return each symbol's 42/252-day moving averages and position."""
    return run_live_crossover(
        replay_table(spark, data_dir, "quotes"),
        new_scratch_path(spark, "live-crossover"),
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote feed and compute positions and returns from 2023 onward, using models fitted on earlier data."""
    quote_stream = replay_table(spark, data_dir, "quotes")
    quotes = read_table(spark, data_dir, "quotes")
    return run_live_scoring(
        quote_stream, quotes, new_scratch_path(spark, "live-scoring"), GO_LIVE_DATE
    )


def stream_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all signals and return the monthly scoreboard of the submitted strategies."""
    signal_stream = replay_table(spark, data_dir, "signals")
    quotes = read_table(spark, data_dir, "quotes")
    return run_live_scoreboard(
        signal_stream, quotes, new_scratch_path(spark, "live-scoreboard")
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
