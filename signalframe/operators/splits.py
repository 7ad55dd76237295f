"""Exact-size train/test splits within each series. Every split adds ``is_train`` and ``is_test`` flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from signalframe.operators.windows import (
    SYMBOL_KEYS,
    date_ordered_window,
    series_length,
    series_window,
)

SPLIT_SEED = 100


def in_sample(rows: DataFrame) -> DataFrame:
    """Flag every row as both training and test data for in-sample evaluation."""
    return rows.selectExpr("*", "true AS is_train", "true AS is_test")


def sequential_split(
    rows: DataFrame, train: float = 0.5, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Assign the earliest ``floor(n * train)`` of each series' n rows to training and the rest to test."""
    return _with_test_flag(
        rows.withColumn(
            "is_train", _in_leading_fraction(train, date_ordered_window(keys))
        )
    )


def three_way_split(
    rows: DataFrame,
    train: float = 0.5,
    validation: float = 0.25,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Split each series chronologically, with a period flagged ``is_validation`` between training and test."""
    window = date_ordered_window(keys)
    flags = {
        "is_train": _in_leading_fraction(train, window),
        "is_test": ~_in_leading_fraction(train + validation, window),
    }
    return rows.withColumns(flags).selectExpr(
        "*", "NOT (is_train OR is_test) AS is_validation"
    )


def shuffled_split(
    rows: DataFrame,
    train: float = 0.5,
    seed: int = SPLIT_SEED,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Randomly assign ``floor(n * train)`` of each series' n rows to training and the rest to test.

    Rows are ordered by a hash of seed, symbol and date, so the split is deterministic across retries and independent
    of partitioning and other symbols.
    """
    sort_key = F.expr(f"md5(concat_ws('|', '{seed:d}', symbol, string(date)))")
    is_train = _in_leading_fraction(train, series_window(keys).orderBy("lot", "date"))
    return _with_test_flag(
        rows.withColumn("lot", sort_key).withColumn("is_train", is_train).drop("lot")
    )


def with_sequence_numbers(
    rows: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Add ``seq_no``, the 1-based row number in date order within each series' training and test sets."""
    return rows.withColumn(
        "seq_no",
        F.row_number().over(date_ordered_window([*keys, "is_train"])).cast("bigint"),
    )


def cross_validation_folds(
    rows: DataFrame, num_folds: int = 5, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Replicate each row once per ``fold``, flagging it as test data in its own fold. Folds are contiguous periods."""
    row_index = F.row_number().over(date_ordered_window(keys)) - 1
    row_count = series_length(date_ordered_window(keys))
    exploded_df = rows.withColumn(
        "own_fold", F.floor(row_index * num_folds / row_count) + 1
    ).selectExpr("*", f"explode(sequence(1, {num_folds:d})) AS fold")
    return _with_test_flag(
        exploded_df.selectExpr("*", "fold <> own_fold AS is_train").drop("own_fold")
    )


def _with_test_flag(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "NOT is_train AS is_test")


def _in_leading_fraction(fraction: float, window: WindowSpec) -> Column:
    return F.row_number().over(window) <= F.floor(series_length(window) * fraction)
