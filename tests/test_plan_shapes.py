"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from signalframe.plans import screens, submissions
from signalframe.session import default_options

SCREENS = [screens.leak_free_screen, screens.cross_validated_screen]
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query, mode="simple"):
        with default_options(spark, {"spark.sql.adaptive.enabled": "false"}):
            query(spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SCREENS, ids=lambda query: query.__name__)
def test_screen_shuffles_only_per_series_aggregates_after_fitting(plan_of, query):
    _, last_shuffle_input, *upstream_shuffles = plan_of(query).split(
        "Exchange hashpartitioning"
    )
    assert (
        len(upstream_shuffles) == 2
        and "partial_sum" in last_shuffle_input.splitlines()[1]
    )


@pytest.mark.parametrize(
    "query", [submissions.strategy_equity_curves, submissions.forecast_backtest]
)
def test_unbounded_tables_are_not_broadcast_joined(plan_of, query):
    assert "Broadcast" not in plan_of(query)
