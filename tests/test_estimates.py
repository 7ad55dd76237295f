"""Tests that approximate results match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from signalframe.plans import feed
from signalframe.plans.feed_sql import EXACT_FEED_COVERAGE, SORTED_RETURNS_PER_YEAR
from signalframe.sources.tables import table_path
from tests.compare import collect_sorted_tuples


def assert_near_rank(value, sorted_values, quantile, error):
    n = len(sorted_values)
    low, high = np.clip(
        [math.floor((quantile - error) * n), math.ceil((quantile + error) * n) + 1],
        1,
        n,
    )
    assert (
        sorted_values[low - 1] <= value <= sorted_values[high - 1]
        or np.isclose(value, [sorted_values[low - 1], sorted_values[high - 1]]).any()
    )


def test_approx_return_quantiles_are_within_rank_error(spark, data_dir, duck):
    returns_by_year = dict(duck.sql(SORTED_RETURNS_PER_YEAR).fetchall())
    actual = feed.approx_return_quantiles(spark, data_dir)
    rows = collect_sorted_tuples(actual)
    assert [row[:3] for row in rows] == [
        (y, pct, len(returns_by_year[y]))
        for y in sorted(returns_by_year)
        for pct in feed.PERCENTILES
    ]
    for year, pct, _, value in rows:
        assert_near_rank(value, returns_by_year[year], pct / 100, error=0.001)


def test_approx_feed_coverage_is_within_tolerance(spark, data_dir, duck):
    approx = collect_sorted_tuples(feed.approx_feed_coverage(spark, data_dir))
    exact = sorted(duck.sql(EXACT_FEED_COVERAGE).fetchall())
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in approx], [row[2:] for row in exact], rtol=0.05
    )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    bars = spark.range(120_000).selectExpr(
        "string(id div 2) AS symbol", "date'2024-01-31' + int(id % 2) AS quote_date"
    )
    estimates = []
    for name, df in {
        "plain": bars,
        "repeated": bars.union(bars.sample(0.5, seed=1)).repartition(5),
    }.items():
        df.write.parquet(table_path(tmp_path / name, "quotes"))
        estimates.append(
            collect_sorted_tuples(
                feed.approx_feed_coverage(spark, tmp_path / name).drop("n_rows")
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0][-1] == (
        "all",
        pytest.approx(60_000, rel=0.05),
        pytest.approx(120_000, rel=0.05),
    )
