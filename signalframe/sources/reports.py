"""Writers for human-readable reports: CSV tables and short text summaries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.ranking import TOP_PLACES, wins_per_strategy
from signalframe.sources.folders import write_text

log = logging.getLogger(__name__)

# Use standard quoting and disable trimming so that names round-trip exactly.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LEADERBOARD_COLUMNS = ("stock", "strat", "performance")
SUMMARY_TOP_N = 5


def write_table_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
) -> None:
    """Write a DataFrame as CSV with a header and no index. Part files, sorted by name, follow ``order_by``."""
    (df.orderBy(*order_by) if order_by else df).select(*columns).write.options(
        **LOSSLESS_CSV_OPTIONS
    ).csv(path)


def write_leaderboard(leaderboard: DataFrame, path: str) -> None:
    """Write ``stock,strat,performance`` as CSV in rank order, best first."""
    write_table_csv(leaderboard, path, ["place"], LEADERBOARD_COLUMNS)


def leaderboard_summary(leaderboard: DataFrame) -> list[str]:
    """Return summary lines for the top five entries and each strategy's win count in the top fifty.

    A screen has only a few strategies, so the counts are safe to collect.
    """
    top_rows = (
        leaderboard.filter(f"place <= {SUMMARY_TOP_N}")
        .select("place", *LEADERBOARD_COLUMNS)
        .collect()
    )
    win_counts = wins_per_strategy(leaderboard).select("strat", "n_top").collect()
    return [
        *(
            f"{rank}. {stock} {strategy} {performance:.6f}"
            for rank, stock, strategy, performance in sorted(top_rows)
        ),
        *(
            f"{strategy}: {n_top} of the first {TOP_PLACES}"
            for strategy, n_top in sorted(win_counts)
        ),
    ]


def write_report(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Log the report lines and write them to a text file."""
    for line in lines:
        log.info("%s", line)
    write_text(spark, path, "".join(f"{line}\n" for line in lines))
