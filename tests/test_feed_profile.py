"""Tests that feed profiling uses more partitions, rather than larger ones, as the feed grows."""

import re

from signalframe.operators.profiles import feed_profile
from tests.builders import day, quote, table


def test_partitions_scale_with_quote_count_and_repeated_dates_count_once(spark, capsys):
    same_day_quotes = [quote(n, "A", 1, 5.0) for n in range(90)]
    invalid_quotes = [
        quote(90, "A", 2, None),
        quote(91, "A", None, -1.0),
        quote(92, None, 1, 5.0),
    ]
    profile = feed_profile(
        table(spark, "quotes", (same_day_quotes + invalid_quotes) * 3),
        quotes_per_task=2,
    )
    profile.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*quote_date.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 140
    assert {row[0]: row[1:] for row in profile.collect()} == {
        "A": (276, 92, 2, day(1), day(2), 1, 3, 270, 3, 3),
        None: (3, 1, 1, day(1), day(1), 0, 0, 3, 0, 0),
    }
