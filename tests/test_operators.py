"""Unit tests for operators, using inputs small enough to check by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from signalframe.functions.trading import frequency_position, threshold_position
from signalframe.operators import features, periods, series, splits
from signalframe.operators.patterns import (
    collect_patterns,
    build_pattern_table,
    with_modal_flags,
)
from signalframe.operators.profiles import histogram
from tests.awkward_data import walk
from tests.builders import day, prices, quote, table
from tests.compare import collect_column, collect_sorted_tuples


def test_quote_series_uses_latest_version_even_if_price_is_missing(spark):
    rows = [quote(9, "A", 1, 1.0), quote(2, "A", 1, 2.0, 5), quote(3, "A", 1, 3.0, 5)]
    rows += [quote(4, "A", 2, 4.0), quote(5, "A", 2, math.nan)]
    assert collect_sorted_tuples(series.quote_series(table(spark, "quotes", rows))) == [
        ("A", day(1), 3.0)
    ]


def test_returns_span_gaps_but_price_lags_do_not(spark):
    returns_df = features.daily_returns(
        series.symbol_series(prices(spark, A=[10, None, 20], B=[1, 2]), ["A"])
    )
    assert collect_column(returns_df, "log_return") == pytest.approx([math.log(2)])
    gapped_df = series.symbol_series(
        prices(spark, A=[1] * 6 + [-1] + [1] * 6), drop_missing=False
    )
    assert collect_column(features.with_lags(gapped_df, "price"), "date") == [
        day(6),
        day(13),
    ]


def test_pivot_close_prices_has_outer_join_semantics(spark):
    prices_df = prices(
        spark, **{"A": [1, 2], "BRK.B": [None, 5, 6], "C": [1] * 9}
    ).dropna()
    pivoted_df = series.pivot_close_prices(prices_df, ["A", "BRK.B"])
    assert pivoted_df.columns == ["date", "A", "BRK.B"]
    assert collect_sorted_tuples(pivoted_df) == [
        (day(1), 1, None),
        (day(2), 2, 5),
        (day(3), None, 6),
    ]


def test_trailing_years_from_leap_day(spark):
    dates_df = spark.range(-400, 400).selectExpr(
        "date'2024-01-01' + int(id) AS quote_date"
    )
    bounds_df = periods.filter_trailing_years(dates_df, dt.date(2024, 2, 29), 1).agg(
        F.min("quote_date"), F.max("quote_date")
    )
    assert tuple(bounds_df.first()) == (dt.date(2023, 2, 28), dt.date(2024, 2, 29))


def test_month_filter_keeps_only_months_in_batch(spark):
    dates_df = spark.range(-60, 200).selectExpr("date'2024-01-01' + int(id) AS date")
    batch_df = dates_df.filter("date IN ('2023-12-31', '2024-01-05', '2024-04-30')")
    assert dates_df.filter(periods.month_range_filter(batch_df)).count() == 31 + 31 + 30
    assert dates_df.filter(periods.month_range_filter(batch_df.limit(0))).count() == 0


@pytest.mark.parametrize(
    "edges, bins", [((0,), [0, 0, 1, 1]), ((-1, 0, 1), [0, 1, 2, 3])]
)
def test_digitize_assigns_edge_values_to_upper_bin(spark, edges, bins):
    lags_df = spark.range(-2, 2).selectExpr("double(id) AS lag_1")
    assert (
        collect_column(features.digitize(lags_df, 1, edges), "bin_1", ["lag_1"]) == bins
    )


def test_position_rules(spark):
    df = spark.createDataFrame(
        [(0, 0, 0.4), (0, 1, 0.5), (1, 0, 0.6), (1, 1, None)],
        "a int, b int, score double",
    )
    positions_df = df.select(
        "a",
        "b",
        frequency_position(["a", "b"]),
        threshold_position(F.col("score"), 0.5),
    )
    assert collect_sorted_tuples(positions_df) == [
        (0, 0, 1, -1),
        (0, 1, 1, -1),
        (1, 0, 1, 1),
        (1, 1, -1, None),
    ]


def test_fit_status_reports_why_series_cannot_be_fitted(spark):
    features_df = features.moment_features(
        prices(
            spark, FLAT=[5] * 20, JUMP=[5] * 19 + [6], WALK=walk(20, 1), FEW=walk(7, 1)
        )
    )
    assert set(
        collect_sorted_tuples(
            features_df.filter("symbol = 'FLAT'"), *features.BIN_COLUMNS
        )
    ) == {(3, 3, 3, 3, 3)}
    statuses = collect_sorted_tuples(
        collect_patterns(build_pattern_table(features_df, features.BIN_COLUMNS)),
        "symbol",
        "status",
    )
    assert statuses == [
        ("FLAT", "one_class"),
        ("JUMP", "one_pattern"),
        ("WALK", "fitted"),
    ]


def test_tied_directions_are_all_flagged(spark):
    counts_df = spark.range(1).selectExpr("3 AS n_down", "1 AS n_flat", "3 AS n_up")
    assert with_modal_flags(counts_df).first()[3:] == (True, False, True)


def test_histogram_bins_are_right_open_except_last(spark):
    returns_df = spark.range(11).selectExpr(
        "'A' AS symbol", "id * 0.1d - 0.3d AS log_return"
    )
    assert collect_column(histogram(returns_df, bins=10), "n_returns", ["bin_no"]) == [
        1
    ] * 9 + [2]


@pytest.mark.parametrize("split", [splits.sequential_split, splits.shuffled_split])
def test_splits_are_exact_disjoint_and_complete(spark, split):
    sizes_df = (
        split(prices(spark, A=[1] * 7, B=[1], C=[1] * 100))
        .groupBy("symbol", "is_train", "is_test")
        .count()
    )
    expected = [
        ("A", False, 4),
        ("A", True, 3),
        ("B", False, 1),
        ("C", False, 50),
        ("C", True, 50),
    ]
    assert collect_sorted_tuples(sizes_df) == [
        (symbol, is_train, not is_train, size) for symbol, is_train, size in expected
    ]


def test_shuffled_split_depends_on_seed_not_partitioning(spark):
    prices_df = prices(spark, A=[1] * 40)
    cases = [(prices_df, 1), (prices_df.repartition(3), 1), (prices_df, 2)]
    train_masks = [
        collect_column(splits.shuffled_split(df, seed=seed), "is_train")
        for df, seed in cases
    ]
    assert train_masks[0] == train_masks[1] != train_masks[2]
