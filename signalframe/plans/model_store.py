"""Fit classifiers on each symbol's full history, persist them and predict next-day positions."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.models.classifiers import (
    DEFAULT_MODELS,
    SERIES_PER_BATCH,
    Models,
    predict_positions,
    fit_models,
)
from signalframe.operators.backtest import unpivot_positions
from signalframe.operators.features import (
    BIN_COLUMNS,
    BIN_EDGE_COLUMNS,
    LAG_COLUMNS,
    digitize_by_edges,
    lagged_returns,
    moment_features,
)
from signalframe.operators.patterns import IS_FITTED, build_pattern_table, training_hits
from signalframe.operators.periods import published
from signalframe.operators.series import quote_series
from signalframe.operators.windows import date_ordered_window, repartition_by_series
from signalframe.session import default_options, materialize, new_scratch_path
from signalframe.sources.folders import publish_table
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import read_table

FIT_METADATA_COLUMNS = ("status", "n_rows", "n_directions", "n_patterns")
# Models are written in batches, so an interrupted run loses at most one. Each batch costs several Spark jobs,
# so the batch count is capped.
SYMBOLS_PER_WRITE = 1_000
MAX_WRITES = 16
INITIAL_FIT_DATE = dt.date(2023, 1, 1)


def get_model_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the model table, which holds the fit status, bin edges and parameters per symbol and model.

    ``history`` is a hash of the dates and closes that the model was fitted on.
    """
    schema = (
        "symbol string, model_name string, status string, n_rows bigint, n_directions int, n_patterns int, "
        "low_edge double, mid_edge double, high_edge double, parameters array<array<double>>, history bigint"
    )
    return KeyedTable(spark, store, schema, ["symbol", "model_name"], gather=False)


def fit_symbol_models(
    prices: DataFrame, models: Models = DEFAULT_MODELS, tasks: int | None = None
) -> DataFrame:
    """Fit each model for every symbol with features, returning one row per fit. ``tasks`` overrides the partition count."""
    keys = ["symbol", *BIN_EDGE_COLUMNS]
    series = (
        repartition_by_series(prices)
        if tasks is None
        else prices.repartition(tasks, "symbol")
    )
    fitted_models = fit_models(
        build_pattern_table(moment_features(series), BIN_COLUMNS, keys),
        BIN_COLUMNS,
        keys,
        models,
    )
    return fitted_models.withColumnRenamed("n_train", "n_rows")


def refresh_models(
    prices: DataFrame, table: KeyedTable, symbols_per_write: int = SYMBOLS_PER_WRITE
) -> DataFrame:
    """Incrementally refresh the store to match a full refit on ``prices``, fitting only new or changed histories.

    Symbols without prices are deleted, and those that cannot be fitted are stored with the reason. Returns each
    symbol's ``change_type`` and ``old_status``. ``prices`` is read twice, so it should be materialized.
    """
    stored_models = table.read(columns=["symbol", "history", "status"])
    history_hashes = prices.groupBy("symbol").agg(
        F.bit_xor(F.xxhash64("date", "price")).alias("history")
    )
    previous_state = stored_models.selectExpr(
        "symbol", "history AS old_history", "status AS old_status"
    ).distinct()
    change_type_expr = """CASE WHEN old_status IS NULL THEN 'insert' WHEN history IS NULL THEN 'delete'
                     WHEN history = old_history THEN 'unchanged' ELSE 'update' END AS change_type"""
    changes = materialize(
        history_hashes.join(previous_state, "symbol", "full").selectExpr(
            "symbol", change_type_expr, "old_status", "history"
        )
    )
    counts = Counter(dict(changes.groupBy("change_type").count().collect()))
    if counts["delete"]:
        table.upsert(
            table.read(changes.filter("change_type = 'delete'").select("symbol")),
            delete_where="true",
        )
    n_stale = counts["insert"] + counts["update"]
    if n_writes := min(math.ceil(n_stale / symbols_per_write), MAX_WRITES):
        # Solvers are fastest on many series at once, so each write batch uses only as many task waves as it can fill.
        cores = prices.sparkSession.sparkContext.defaultParallelism
        tasks = cores * math.ceil(n_stale / n_writes / cores / SERIES_PER_BATCH)
        stale_symbols = changes.filter("change_type IN ('insert', 'update')")
        stale_symbols = stale_symbols.selectExpr(
            "symbol", "history", f"int(pmod(xxhash64(symbol), {n_writes})) AS write_no"
        )
        pending_prices = materialize(
            prices.join(stale_symbols.drop("history"), "symbol"),
            partition_by=["write_no"],
        )
        # Partitions are sized explicitly, so disable AQE partition coalescing.
        with default_options(
            prices.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        ):
            for write_no in range(n_writes):
                batch_filter = f"write_no = {write_no}"
                table.upsert(
                    _build_model_rows(
                        stale_symbols.filter(batch_filter),
                        pending_prices.filter(batch_filter),
                        tasks,
                    )
                )
    return changes.drop("history")


def evaluate_stored_models(prices: DataFrame, table: KeyedTable) -> DataFrame:
    """Reload each model and its bin edges from a refreshed store and count correct in-sample predictions as ``n_hits``."""
    stored_models = table.read(
        columns=[*table.keys, *FIT_METADATA_COLUMNS, *BIN_EDGE_COLUMNS]
    )
    edges = (
        stored_models.filter(IS_FITTED).select("symbol", *BIN_EDGE_COLUMNS).distinct()
    )
    features = digitize_by_edges(
        lagged_returns(repartition_by_series(prices)).join(edges, "symbol")
    )
    scored = predict_positions(
        build_pattern_table(features, BIN_COLUMNS), table.read(), BIN_COLUMNS
    )
    positions = unpivot_positions(
        scored,
        {name: F.col(f"pos_{name}") for name in DEFAULT_MODELS},
        label="model_name",
    )
    hits = positions.groupBy(*table.keys).agg(
        F.sum(training_hits("position")).alias("n_hits")
    )
    return stored_models.join(hits, list(table.keys), "left")


def predict_next_day_positions(prices: DataFrame, table: KeyedTable) -> DataFrame:
    """Predict each stored model's position for the day after its symbol's latest price."""
    edges = (
        table.read(columns=["symbol", "status", *BIN_EDGE_COLUMNS])
        .filter(IS_FITTED)
        .drop("status")
        .distinct()
    )
    # Shift the lags for the next day: the latest return becomes lag 1, and lag n becomes lag n + 1.
    next_day_lags = (
        lagged_returns(repartition_by_series(prices), len(LAG_COLUMNS) - 1)
        .withColumn("is_last", F.lead("date").over(date_ordered_window()).isNull())
        .filter("is_last")
        .select("symbol", "date", "log_return", *LAG_COLUMNS[:-1])
        .toDF("symbol", "last_date", *LAG_COLUMNS)
    )
    patterns = digitize_by_edges(next_day_lags.join(edges, "symbol"))
    scored = predict_positions(
        patterns.select("symbol", "last_date", *BIN_COLUMNS), table.read(), BIN_COLUMNS
    )
    return scored.select(
        "symbol", "last_date", *BIN_COLUMNS, *[f"pos_{name}" for name in DEFAULT_MODELS]
    )


def run_model_fit(quotes: DataFrame, store: str) -> DataFrame:
    """Refresh the classifiers in ``store`` from the full ``quotes`` feed and return metrics for each fit."""
    prices = materialize(quote_series(quotes))
    table = get_model_table(quotes.sparkSession, store)
    refresh_models(prices, table)
    return evaluate_stored_models(prices, table).drop(*BIN_EDGE_COLUMNS)


def run_model_refresh(quotes: DataFrame, store: str) -> DataFrame:
    """Refresh the classifiers in ``store`` from the full ``quotes`` feed and report the changes per symbol."""
    prices = materialize(quote_series(quotes))
    table = get_model_table(quotes.sparkSession, store)
    changes = refresh_models(prices, table)
    edge_exprs = [
        F.expr(f"max(if({IS_FITTED}, {name}, NULL)) AS {name}")
        for name in BIN_EDGE_COLUMNS
    ]
    hit_exprs = [
        F.expr(f"max(if(model_name = '{name}', n_hits, NULL)) AS hits_{name}")
        for name in DEFAULT_MODELS
    ]
    fit_summary = (
        evaluate_stored_models(prices, table)
        .groupBy("symbol", "status", "n_rows")
        .agg(*edge_exprs, *hit_exprs)
    )
    return changes.join(fit_summary, "symbol", "left")


def run_next_day(quotes: DataFrame, store: str, output: str) -> DataFrame:
    """Refresh the models in ``store``, then overwrite ``output`` with next-day positions."""
    prices = materialize(quote_series(quotes))
    table = get_model_table(quotes.sparkSession, store)
    refresh_models(prices, table)
    return publish_table(predict_next_day_positions(prices, table), output)


def fit_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store three classifiers per symbol and return their status, training size and in-sample hits."""
    return run_model_fit(
        read_table(spark, data_dir, "quotes"), new_scratch_path(spark, "models")
    )


def refresh_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models as of the start of 2023, refresh them from the full feed and return each symbol's change and final fit."""
    quotes = read_table(spark, data_dir, "quotes")
    store = new_scratch_path(spark, "models")
    refresh_models(
        materialize(quote_series(published(quotes, before=INITIAL_FIT_DATE))),
        get_model_table(spark, store),
    )
    return run_model_refresh(quotes, store)


def next_day_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted symbol's latest pattern and each stored model's position for the next trading day."""
    scratch_dir = new_scratch_path(spark, "next-day")
    return run_next_day(
        read_table(spark, data_dir, "quotes"),
        f"{scratch_dir}/models",
        f"{scratch_dir}/positions",
    )


def _build_model_rows(symbols: DataFrame, prices: DataFrame, tasks: int) -> DataFrame:
    """Build model rows in ``tasks`` partitions for all ``symbols``, including those with too few prices for features."""
    symbol_model_pairs = symbols.withColumn(
        "model_name", F.explode(F.lit(list(DEFAULT_MODELS)))
    )
    fitted_models = fit_symbol_models(prices, tasks=tasks)
    rows = symbol_model_pairs.join(
        fitted_models.hint("merge"), ["symbol", "model_name"], "left"
    ).coalesce(tasks)
    return rows.fillna(
        {"status": "too_short", "n_rows": 0, "n_directions": 0, "n_patterns": 0}
    )
