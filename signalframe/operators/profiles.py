"""Descriptive statistics for raw sources and return series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.numbers import (
    RETURN_DIGITS,
    is_valid_price,
    fast_round,
    fast_round_sql,
)
from signalframe.functions.trading import annualized_volatility
from signalframe.operators.windows import (
    SYMBOL_KEYS,
    date_ordered_window,
    series_length,
    series_window,
)
from signalframe.session import get_task_count

HISTOGRAM_BINS = 35
QUOTES_PER_TASK = 500_000


def feed_profile(
    quotes_df: DataFrame, quotes_per_task: int = QUOTES_PER_TASK
) -> DataFrame:
    """Profile the raw feed per symbol: rows, distinct quotes, dates, revised dates and closing price quality.

    Counts are salted by quote ID, then rolled up by day and by symbol, to spread a skewed symbol across all tasks.
    Nearly every row has a distinct quote ID and symbol-date key that a task must hold in its aggregation state, so the
    feed is counted first to size the partitions.
    """
    num_partitions = max(
        get_task_count(quotes_df.sparkSession),
        math.ceil(quotes_df.count() / quotes_per_task),
    )
    day_keys = ["symbol", "quote_date"]
    salted_df = quotes_df.select(
        *day_keys,
        "quote_id",
        F.pmod(F.hash("quote_id"), F.lit(num_partitions)).alias("share"),
        is_valid_price("close_price").alias("is_valid"),
        F.expr("close_price IS NULL OR isnan(close_price)").alias("is_missing"),
    )
    counts = {
        "n_rows": F.count("*"),
        "n_quotes": F.count_distinct("quote_id"),
        "n_valid": F.count_if("is_valid"),
        "n_missing": F.count_if("is_missing"),
    }
    repartitioned_df = salted_df.repartition(num_partitions, *day_keys, "share")
    partial_df = repartitioned_df.groupBy(*day_keys, "share").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    daily_df = (
        partial_df.repartition(num_partitions, *day_keys)
        .groupBy(*day_keys)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return daily_df.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_quotes").alias("n_quotes"),
        F.count("quote_date").alias("n_dates"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.expr("count_if(quote_date IS NOT NULL AND n_quotes > 1)").alias(
            "n_revised_dates"
        ),
        F.expr("sum(if(quote_date IS NULL, n_rows, 0))").alias("n_null_date"),
        F.sum("n_valid").alias("n_valid_close"),
        F.sum("n_missing").alias("n_missing_close"),
        F.expr("sum(n_rows - n_valid - n_missing)").alias("n_bad_close"),
    )


def price_profile(prices_df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Compute the date count, non-null price count and date range per series. Expects one row per series and date."""
    return prices_df.groupBy(*keys).agg(
        F.count("*").alias("n_dates"),
        F.count("price").alias("n_prices"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def head_and_tail(
    df: DataFrame, n: int = 5, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Return the first and last ``n`` rows of each series, with their ``side`` and rank from that end (``place``)."""
    window_exprs = {
        "row_no": F.row_number().over(date_ordered_window(keys)),
        "size": series_length(date_ordered_window(keys)),
    }
    return (
        df.withColumns(window_exprs)
        .selectExpr(
            "*",
            "stack(2, 'head', row_no, 'tail', int(size - row_no + 1)) AS (side, place)",
        )
        .filter(f"place <= {n:d}")
        .drop(*window_exprs)
    )


def moments(returns_df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Compute the mean, sample standard deviation, outer bin edges and annualized volatility of returns per series."""
    mean = F.avg("log_return")
    stddev = F.stddev_samp("log_return")
    stats = {
        "mean_return": mean,
        "std_return": stddev,
        "low_edge": mean - stddev,
        "high_edge": mean + stddev,
        "annual_vol": annualized_volatility("log_return"),
    }
    return returns_df.groupBy(*keys).agg(
        F.count("*").alias("n_returns"),
        *[F.round(value, RETURN_DIGITS).alias(name) for name, value in stats.items()],
    )


def histogram(
    returns_df: DataFrame, bins: int = HISTOGRAM_BINS, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Count each series' returns in equal-width bins between its minimum and maximum, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. Constant returns use a range of width 1.
    """

    def bin_edge_sql(index_expr: str) -> str:
        return fast_round_sql(
            f"low + (high - low) * ({index_expr}) / {bins:d}", RETURN_DIGITS
        )

    window = series_window(keys)
    bounds_df = returns_df.withColumns(
        {
            "low": F.min("log_return").over(window),
            "high": F.max("log_return").over(window),
        }
    )
    padded_df = bounds_df.select(
        *keys,
        fast_round("log_return", RETURN_DIGITS).alias("value"),
        F.expr("if(low = high, low - 0.5, low) AS low"),
        F.expr("if(low = high, high + 0.5, high) AS high"),
    )
    # Bin by the upper bound of the rounding interval, so a return equal to a rounded edge counts as reaching it.
    scaled_value_sql = f"(value + 0.5e-{RETURN_DIGITS} - low) / (high - low) * {bins}"
    bin_no = F.expr(f"int(ceil(greatest(least({scaled_value_sql}, {bins}), 1)))")
    counts_df = padded_df.groupBy(*keys, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"), F.max("low").alias("low"), F.max("high").alias("high")
    )
    return (
        counts_df.groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, n))) AS counts"),
            F.max("low").alias("low"),
            F.max("high").alias("high"),
        )
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            f"{bin_edge_sql('bin_no - 1')} AS low_edge",
            f"{bin_edge_sql('bin_no')} AS high_edge",
            "coalesce(counts[bin_no], 0) AS n_returns",
        )
    )
