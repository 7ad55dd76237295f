"""Pattern tables: day counts per series and combination of bins (a pattern).

Five lags with four bins each give at most 1,024 patterns, regardless of the length or number of series. All models
on binned lags are fitted and scored on this table. The aggregation is lossless for them: counts act as sample weights,
and days with the same pattern have the same position, so their returns can be pre-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.operators.windows import SYMBOL_KEYS, series_window

COUNT_COLUMN_BY_DIRECTION = {-1: "n_down", 0: "n_flat", 1: "n_up"}
COUNT_COLUMNS = tuple(COUNT_COLUMN_BY_DIRECTION.values())
IS_FITTED = "status = 'fitted'"


def build_pattern_table(
    df: DataFrame,
    bin_cols: Sequence[str],
    keys: Sequence[str] = SYMBOL_KEYS,
    train: str = "true",
    periods: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by series and pattern, counting the down, flat and up days that match the ``train`` predicate.

    For each of ``periods``, add the count of days flagged ``is_<period>`` as ``n_<period>`` and the sum of their log
    returns as ``return_<period>``. ``extra_aggs`` lists additional aggregate expressions.
    """
    agg_exprs = [
        f"count_if(({train}) AND direction = {d}) AS {name}"
        for d, name in COUNT_COLUMN_BY_DIRECTION.items()
    ]
    for name in periods:
        agg_exprs += [
            f"count_if(is_{name}) AS n_{name}",
            f"sum(if(is_{name}, log_return, 0)) AS return_{name}",
        ]
    return df.groupBy(*keys, *bin_cols).agg(*map(F.expr, agg_exprs), *extra_aggs)


def with_modal_flags(patterns_df: DataFrame) -> DataFrame:
    """Flag each pattern's most frequent direction, including ties."""
    max_count = F.greatest(*COUNT_COLUMNS)
    return patterns_df.withColumns(
        {
            f"{name.removeprefix('n_')}_is_max": F.col(name) == max_count
            for name in COUNT_COLUMNS
        }
    )


def modal_direction(n_down: Column, n_flat: Column, n_up: Column) -> Column:
    """Return the most frequent direction. Ties resolve to the highest, so unseen patterns default to long."""
    counts = zip(COUNT_COLUMN_BY_DIRECTION, (n_down, n_flat, n_up))
    return F.greatest(
        *[F.array(count, F.lit(direction)) for direction, count in counts]
    )[1].cast("int")


def with_learned_position(
    df: DataFrame, bin_cols: Sequence[str], keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Set each row's ``position`` to the modal direction of its pattern among the ``is_train`` rows."""
    window = series_window([*keys, *bin_cols])
    counts = [
        F.expr(f"count_if(is_train AND direction = {d})").over(window)
        for d in COUNT_COLUMN_BY_DIRECTION
    ]
    return df.withColumn("position", modal_direction(*counts))


def training_hits(position_col: str) -> Column:
    """Return the number of a pattern's training days whose direction matches ``position_col``."""
    return F.expr(f"array({', '.join(COUNT_COLUMNS)})[{position_col} + 1]")


def collect_patterns(
    patterns_df: DataFrame,
    keys: Sequence[str] = SYMBOL_KEYS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each series into a ``patterns`` array, ``n_train``, ``n_directions``, ``n_patterns`` and ``status``.

    The status is 'fitted' if the training data has multiple directions and multiple patterns. Otherwise it gives the
    reason the series cannot be fitted.
    """
    train_count_sql = " + ".join(COUNT_COLUMNS)
    struct_fields = ", ".join(name for name in patterns_df.columns if name not in keys)
    agg_exprs = [
        f"collect_list(struct({struct_fields})) AS patterns",
        f"sum({train_count_sql}) AS n_train",
        "int(sum(n_down) > 0) + int(sum(n_flat) > 0) + int(sum(n_up) > 0) AS n_directions",
        f"int(count_if({train_count_sql} > 0)) AS n_patterns",
    ]
    status = """CASE WHEN n_train = 0 THEN 'too_short' WHEN n_directions = 1 THEN 'one_class'
                     WHEN n_patterns = 1 THEN 'one_pattern' ELSE 'fitted' END AS status"""
    return (
        patterns_df.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs), *extra_aggs)
        .selectExpr("*", status)
    )


def explode_patterns(df: DataFrame, array_cols: Sequence[str] = ()) -> DataFrame:
    """Explode to one row per pattern. ``array_cols`` names additional arrays with one element per pattern."""
    select_exprs = [
        f"{name}[index] AS {name}" if name in array_cols else name
        for name in df.columns
        if name != "patterns"
    ]
    return df.selectExpr("*", "posexplode(patterns) AS (index, pattern)").selectExpr(
        *select_exprs, "pattern.*"
    )
