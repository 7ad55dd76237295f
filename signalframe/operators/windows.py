"""Per-series window specifications, repartitioning and deduplication helpers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalframe.session import get_task_count

SYMBOL_KEYS = ("symbol",)


def series_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return an unordered window over all rows of a series."""
    return Window.partitionBy(*keys)


def date_ordered_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a per-series window ordered by date. Offsets count rows, not calendar days."""
    return series_window(keys).orderBy("date")


def expanding_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def series_length(window: WindowSpec) -> Column:
    """Count the rows in a series. Using an ordered window lets the count share a pass with its ranking functions."""
    return F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def filter_min_length(
    df: DataFrame, min_rows: int, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows."""
    return (
        df.withColumn("size", series_length(date_ordered_window(keys)))
        .filter(f"size >= {min_rows:d}")
        .drop("size")
    )


def repartition_by_series(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEYS, waves: int = 1
) -> DataFrame:
    """Repartition by series for compute-intensive work, such as grid searches and model fitting.

    This replaces the shuffle that the first window would add and prevents adaptive query execution from coalescing
    the small input into a few partitions. Increase ``waves`` to balance series of uneven cost across smaller tasks.
    """
    return df.repartition(get_task_count(df.sparkSession, waves), *keys)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column] = F.max_by,
) -> DataFrame:
    """Return ``value_cols`` from each key's last row by the ``order_by`` expressions (first row with ``F.min_by``).

    Partial aggregation reduces each key to one row per task before the shuffle, however many duplicates it has.
    """
    selected_row = agg_func(
        F.struct(*value_cols), F.expr(f"struct({', '.join(order_by)})")
    )
    return df.groupBy(*keys).agg(selected_row.alias("winner")).select(*keys, "winner.*")
