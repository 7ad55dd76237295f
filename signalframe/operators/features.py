"""Return, lag, bin and z-score features. All windows share a partitioning, so chaining them needs only one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.numbers import (
    MIN_STDDEV,
    RETURN_DIGITS,
    fast_round,
    fast_round_sql,
)
from signalframe.functions.trading import direction, log_return
from signalframe.operators.windows import (
    SYMBOL_KEYS,
    date_ordered_window,
    series_window,
)

MODEL_LAGS = 5
BIN_EDGE_COLUMNS = ("low_edge", "mid_edge", "high_edge")
ZSCORE_DIGITS = 9


def numbered_columns(prefix: str, count: int = MODEL_LAGS) -> list[str]:
    """Return numbered column names, such as ``lag_1`` to ``lag_5``."""
    return [f"{prefix}_{k}" for k in range(1, count + 1)]


LAG_COLUMNS = numbered_columns("lag")
BIN_COLUMNS = numbered_columns("bin")
ZSCORE_COLUMNS = numbered_columns("z")


def with_returns(prices_df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Add row-over-row ``log_return`` and ``direction``, ignoring date gaps. Both are null on a series' first row."""
    return_expr = log_return(
        F.col("price"), F.lag("price").over(date_ordered_window(keys))
    )
    return prices_df.withColumn("log_return", return_expr).withColumn(
        "direction", direction()
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, such as the warm-up rows of lags and moving averages."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def daily_returns(prices_df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Compute daily returns, dropping the first row of each series."""
    return drop_incomplete(with_returns(prices_df, keys), ["log_return"])


def with_lags(
    df: DataFrame,
    column: str,
    lags: int = MODEL_LAGS,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Add lags 1 to ``lags`` of ``column`` as ``lag_k``, dropping rows where the column or any lag is null."""
    lag_cols = numbered_columns("lag", lags)
    window = date_ordered_window(keys)
    lagged_df = df.withColumns(
        {
            name: F.lag(column, k).over(window)
            for k, name in enumerate(lag_cols, start=1)
        }
    )
    return drop_incomplete(lagged_df, [column, *lag_cols])


def lagged_returns(
    prices_df: DataFrame, lags: int = MODEL_LAGS, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Compute each return and its ``lags`` preceding returns. A series of n prices yields n - lags - 1 rows."""
    return with_lags(with_returns(prices_df, keys), "log_return", lags, keys)


def digitize(
    df: DataFrame,
    lags: int = MODEL_LAGS,
    edges: Sequence[float | str] = (0,),
    digits: int | None = None,
) -> DataFrame:
    """Add ``bin_k``, the number of ``edges`` (literals or column names) less than or equal to ``lag_k``.

    By default, negative returns map to 0 and others to 1. If ``digits`` is set, lags are rounded before comparison.
    """
    lag_exprs = [
        lag if digits is None else fast_round_sql(lag, digits)
        for lag in numbered_columns("lag", lags)
    ]
    bin_exprs = [
        " + ".join(f"int({lag_expr} >= {edge})" for edge in edges)
        for lag_expr in lag_exprs
    ]
    return df.withColumns(
        {
            name: F.expr(bin_expr)
            for name, bin_expr in zip(numbered_columns("bin", lags), bin_exprs)
        }
    )


def with_moment_edges(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS, fit_on: str = "true"
) -> DataFrame:
    """Add three bin edges per series: the mean return, and the mean plus or minus one sample standard deviation.

    Edges are fitted on rows matching ``fit_on``. Series with fewer than two such rows are dropped because their
    standard deviation is undefined.
    """
    sample = F.expr(f"if({fit_on}, log_return, NULL)")
    window = series_window(keys)
    moments_df = df.withColumns(
        {
            "mean": F.avg(sample).over(window),
            "deviation": F.stddev_samp(sample).over(window),
        }
    )
    edge_exprs = ("mean - deviation", "mean", "mean + deviation")
    edges = {
        name: fast_round(edge_expr, RETURN_DIGITS)
        for name, edge_expr in zip(BIN_EDGE_COLUMNS, edge_exprs)
    }
    return (
        drop_incomplete(moments_df, ["deviation"])
        .withColumns(edges)
        .drop("mean", "deviation")
    )


def digitize_by_edges(df: DataFrame, lags: int = MODEL_LAGS) -> DataFrame:
    """Assign lags to bins 0 to 3 using each row's bin edge columns."""
    return digitize(df, lags, BIN_EDGE_COLUMNS, RETURN_DIGITS)


def sign_features(
    prices_df: DataFrame, lags: int = MODEL_LAGS, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Compute lagged returns and binarize them by sign."""
    return digitize(lagged_returns(prices_df, lags, keys), lags)


def moment_features(
    prices_df: DataFrame, lags: int = MODEL_LAGS, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Compute lagged returns and discretize them into four bins, with edges fitted on the whole series."""
    return digitize_by_edges(
        with_moment_edges(lagged_returns(prices_df, lags, keys), keys), lags
    )


def with_zscores(
    df: DataFrame,
    lags: int = MODEL_LAGS,
    keys: Sequence[str] = SYMBOL_KEYS,
    fit_on: str = "true",
) -> DataFrame:
    """Add ``z_k``, the z-score of ``lag_k``, fitted per lag on rows matching ``fit_on``; null for constant lags."""
    window = series_window(keys)
    moment_exprs = {}
    zscore_exprs = {}
    for lag_col, zscore_col in zip(
        numbered_columns("lag", lags), numbered_columns("z", lags)
    ):
        sample = F.expr(f"if({fit_on}, {lag_col}, NULL)")
        moment_exprs[f"{lag_col}_mean"] = F.avg(sample).over(window)
        moment_exprs[f"{lag_col}_deviation"] = F.stddev_samp(sample).over(window)
        zscore_sql = f"if({lag_col}_deviation >= {MIN_STDDEV}, ({lag_col} - {lag_col}_mean) / {lag_col}_deviation, NULL)"
        zscore_exprs[zscore_col] = fast_round(zscore_sql, ZSCORE_DIGITS)
    return df.withColumns(moment_exprs).withColumns(zscore_exprs).drop(*moment_exprs)
