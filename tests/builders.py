"""Helpers for building small test inputs and inspecting job output."""

import csv
import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import make_arrow_table


def day(day_number: int) -> dt.date:
    """Convert a day number to a date, where day 1 is 1 January 2024."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=day_number)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def prices(spark: SparkSession, **series: list[float | None]) -> DataFrame:
    """Build a price table with one series per keyword argument, each starting on day 1."""
    rows = [
        (name, day(n), price, "")
        for name, values in series.items()
        for n, price in enumerate(values, start=1)
    ]
    return table(spark, "eod_prices", rows).selectExpr(
        "instrument AS symbol", "price_date AS date", "price"
    )


def quote(
    quote_id: int,
    symbol: str | None,
    quote_day: int | None,
    close: float | None,
    published: int = 0,
) -> tuple:
    """Build a quote row for ``quote_day``, published the same day unless ``published`` is given."""
    published_at = dt.datetime.combine(day(published or quote_day or 1), dt.time(21))
    return (
        quote_id,
        symbol,
        quote_day and day(quote_day),
        2.0,
        1.0,
        1.5,
        close,
        100,
        close,
        published_at,
    )


def make_quote_feed(spark: SparkSession, **series: list[float | None]) -> DataFrame:
    """Build a quote feed with one symbol's closing prices per keyword argument, each starting on day 1."""
    closes = [
        (symbol, n, close)
        for symbol, values in series.items()
        for n, close in enumerate(values, start=1)
    ]
    return table(
        spark, "quotes", [quote(quote_id, *row) for quote_id, row in enumerate(closes)]
    )


def with_failing_column(df: DataFrame, column: str = "close_price") -> DataFrame:
    """Make any task that reads ``column`` fail, to simulate an interrupted job."""
    failing_expr = f"if(hash({column}) = 1, {column}, raise_error('stopped'))"
    return df.selectExpr(
        *[
            f"{failing_expr} AS {name}" if name == column else name
            for name in df.columns
        ]
    )


def read_csv_rows(directory: str | Path) -> list[list[str]]:
    """Read the rows of all CSV files under a directory, in file path order."""
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.reader(csv_file)
    return rows


def snapshot_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
