"""Match a manually maintained ticker universe against the quote feed. Symbols are compared as exact strings."""

import datetime as dt

from pyspark.sql import DataFrame

from signalframe.operators.periods import filter_trailing_years
from signalframe.operators.series import latest_bars


def distinct_symbols(universe_df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the universe."""
    return universe_df.select("symbol").filter("symbol IS NOT NULL").distinct()


def filter_to_universe(df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in the universe.

    Apply this after deduplicating versions: Spark pushes the join below the aggregation if the universe is small
    enough to broadcast, and a larger universe joins against at most one row per symbol and day.
    """
    return df.join(universe_df.select("symbol"), "symbol", "left_semi")


def ingest_universe(
    universe_df: DataFrame, quotes_df: DataFrame, run_date: dt.date, years: int
) -> DataFrame:
    """Return the latest daily bars of each symbol in the universe for the trailing ``years`` through ``run_date``."""
    return filter_to_universe(
        latest_bars(filter_trailing_years(quotes_df, run_date, years)), universe_df
    )


def missing_symbols(universe_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the symbols in the universe that have no rows in ``loaded_df``."""
    return distinct_symbols(universe_df).join(
        loaded_df.select("symbol").distinct(), "symbol", "left_anti"
    )
