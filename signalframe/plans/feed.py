"""Clean and profile the raw price sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numbers import is_valid_price
from signalframe.operators.features import daily_returns, with_returns
from signalframe.operators.profiles import feed_profile, head_and_tail, price_profile
from signalframe.operators.series import (
    HAS_BAR_KEY,
    aligned_series,
    instrument_series,
    latest_bars,
    with_instrument_names,
    with_quote_names,
)
from signalframe.session import new_scratch_path
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.tables import read_closes, read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Distinct counts are exact up to 2 ** 14, and have a standard error of 0.8% beyond.
SKETCH_BITS = 14


def run_cleaning(quotes: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with one valid close per symbol and date, and quarantine the rejected rows.

    A single write produces both ``part=closes`` and ``part=quarantine``. Each symbol's closes are clustered in one
    sorted file, so queries that filter by symbol can use Parquet statistics for data skipping.
    """
    columns = ["symbol", "quote_date", "close_price", "quote_id"]
    missing_close_reason = F.when(
        F.expr("close_price IS NULL OR isnan(close_price)"), "missing_close"
    )
    latest = latest_bars(quotes, columns[2:]).withColumn(
        "reason", missing_close_reason.when(~is_valid_price("close_price"), "bad_close")
    )
    null_key_rows = quotes.filter(f"NOT ({HAS_BAR_KEY})").selectExpr(
        *columns, "if(symbol IS NULL, 'missing_symbol', 'missing_date') AS reason"
    )
    rows = latest.repartition("symbol").unionByName(null_key_rows)
    rows = rows.withColumn("part", F.expr("if(reason IS NULL, 'closes', 'quarantine')"))
    with VersionedFolder(quotes.sparkSession, output).replacing() as path:
        rows.sortWithinPartitions("part", "symbol", "quote_date").write.partitionBy(
            "part"
        ).parquet(path)
    return (
        quotes.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .filter("part = 'closes'")
        .select(columns)
    )


def clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest close per symbol and date, then drop invalid prices."""
    return run_cleaning(
        read_table(spark, data_dir, "quotes"), new_scratch_path(spark, "closes")
    )


def profile_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed per symbol: row counts, duplicates, revisions, date range and invalid closes."""
    return feed_profile(read_table(spark, data_dir, "quotes"))


def profile_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the end-of-day sheets per instrument: date count, valid price count and date range."""
    prices = instrument_series(
        read_table(spark, data_dir, "eod_prices"), drop_missing=False
    )
    return with_instrument_names(price_profile(prices))


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's prices for the dates on which all of its instruments have a price."""
    return with_instrument_names(
        aligned_series(read_table(spark, data_dir, "eod_prices"))
    )


def series_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each symbol's first and last five closes, with returns rounded to four decimals."""
    head_tail_rows = head_and_tail(with_returns(read_closes(spark, data_dir)))
    preview = head_tail_rows.selectExpr(
        "symbol",
        "side",
        "place",
        "date",
        "price",
        "bround(log_return, 4) AS log_return",
    )
    return with_quote_names(preview)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily returns per year across all symbols by merging per-task quantile sketches."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    return (
        daily_returns(read_closes(spark, data_dir))
        .groupBy(F.year("date").alias("quote_year"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx("log_return", probabilities, QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array{PERCENTILES}, q)) AS (pct, log_return)"
        )
        .select("quote_year", "pct", "n_returns", "log_return")
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct symbols and bars in one scan of the raw feed, per month and overall ('all').

    A merged theta sketch depends only on the set of input values, so duplicates and row order do not affect estimates.
    """
    monthly = (
        read_table(spark, data_dir, "quotes")
        .filter(HAS_BAR_KEY)
        .groupBy(F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("n_symbols"),
            F.theta_sketch_agg(F.xxhash64("symbol", "quote_date"), SKETCH_BITS).alias(
                "n_bars"
            ),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("n_symbols", "n_bars")
    ]
    return (
        monthly.withColumn(
            "period_name",
            F.expr("explode(array(substring_index(string(month), '-', 2), 'all'))"),
        )
        .groupBy("period_name")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
