"""Compute strategy returns, equity curves and performance metrics from daily positions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.trading import annualized_volatility, gross_performance
from signalframe.operators.windows import (
    SYMBOL_KEYS,
    date_ordered_window,
    expanding_window,
)

# A symbol can have any number of strategies, so windows and aggregations are keyed by both symbol and strategy.
STRATEGY_KEYS = ("symbol", "strat")

# Metrics that :func:`summarize` can compute from ``position``, ``direction`` and ``log_return``.
METRICS = {
    "n_days": lambda: F.count("*"),
    "n_long": lambda: F.expr("count_if(position = 1)"),
    "n_out": lambda: F.expr("count_if(position = 0)"),
    "n_short": lambda: F.expr("count_if(position = -1)"),
    "n_trades": lambda: F.count_if("is_trade"),
    "n_hits": lambda: F.expr("count_if(position = direction)"),
    "n_misses": lambda: F.expr("count_if(position <> direction)"),
    "market": lambda: gross_performance("log_return"),
    "strategy": lambda: gross_performance(strategy_return()),
    "market_vol": lambda: annualized_volatility("log_return"),
    "strategy_vol": lambda: annualized_volatility(strategy_return()),
}


def strategy_return() -> Column:
    """Compute the same-day log return of a position chosen before the trading day."""
    return F.expr("position * log_return + 0e0")


def with_lagged_strategy_returns(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Add the previous row's position as ``held`` and its ``strategy_return``, for positions chosen at the close."""
    lagged_df = df.withColumn("held", F.lag("position").over(date_ordered_window(keys)))
    return lagged_df.withColumn("strategy_return", F.expr("held * log_return + 0e0"))


def is_trade(keys: Sequence[str] = SYMBOL_KEYS) -> Column:
    """Flag rows whose position differs from the previous row's. The first row of a series is its opening trade."""
    return ~F.col("position").eqNullSafe(
        F.lag("position").over(date_ordered_window(keys))
    )


def unpivot_positions(
    df: DataFrame, positions: Mapping[str, Column], label: str = "strat"
) -> DataFrame:
    """Unpivot to one row per day and named position. Unlike ``unpivot``, ``stack`` preserves series partitioning."""
    stack_args = [
        arg for name, position in positions.items() for arg in (F.lit(name), position)
    ]
    return df.select(
        "*", F.stack(F.lit(len(positions)), *stack_args).alias(label, "position")
    )


def summarize(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Aggregate the requested :data:`METRICS` per series, applying each position to the same day's return."""
    if "n_trades" in metrics:
        df = df.withColumn("is_trade", is_trade(keys))
    return df.groupBy(*keys).agg(*[METRICS[name]().alias(name) for name in metrics])


def equity_curve(
    return_expr: str, keys: Sequence[str] = SYMBOL_KEYS, scored: str = "true"
) -> Column:
    """Compound the log returns in ``return_expr`` over rows matching the ``scored`` predicate; null for other rows."""
    return F.when(
        F.expr(scored),
        F.exp(
            F.sum(F.expr(f"if({scored}, {return_expr}, NULL)")).over(
                expanding_window(keys)
            )
        ),
    )


def with_equity_curves(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS, scored: str = "true"
) -> DataFrame:
    """Add ``market_equity`` from ``log_return`` and ``strategy_equity`` from ``strategy_return``."""
    return_cols = {"market_equity": "log_return", "strategy_equity": "strategy_return"}
    return df.withColumns(
        {
            name: equity_curve(return_col, keys, scored)
            for name, return_col in return_cols.items()
        }
    )


def union_results(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)
