"""Trading and publication date filters that support Parquet predicate pushdown."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_trailing_years(
    quotes_df: DataFrame, run_date: dt.date, years: int
) -> DataFrame:
    """Keep quotes from ``years`` years before ``run_date`` through ``run_date``, inclusive.

    A start date of 29 February falls back to the 28th in non-leap years.
    """
    end_date = F.lit(run_date)
    return quotes_df.filter(
        F.col("quote_date").between(F.add_months(end_date, -12 * years), end_date)
    )


def published(
    quotes_df: DataFrame, since: dt.date | None = None, before: dt.date | None = None
) -> DataFrame:
    """Keep quotes published in ``[since, before)``. Both bounds are optional UTC dates or datetimes."""
    if since is not None:
        quotes_df = quotes_df.filter(
            f"published_at >= TIMESTAMP_NTZ '{since.isoformat()}'"
        )
    if before is not None:
        quotes_df = quotes_df.filter(
            f"published_at < TIMESTAMP_NTZ '{before.isoformat()}'"
        )
    return quotes_df


def month_range_filter(df: DataFrame, column: str = "date") -> Column:
    """Build a predicate on a date ``column`` for the months in ``df``, merging consecutive months into one range.

    This lets a small batch scan only the relevant part of a long history. Only distinct months are collected to the
    driver, so the result is bounded by the date range.
    """
    months_df = (
        df.selectExpr(f"year({column}) * 12 + month({column}) - 1 AS month")
        .dropna()
        .distinct()
    )
    months = {row.month for row in months_df.collect()}
    starts = sorted(month for month in months if month - 1 not in months)
    stops = sorted(month + 1 for month in months if month + 1 not in months)
    predicates = [
        f"{column} >= {_month_start_sql(a)} AND {column} < {_month_start_sql(b)}"
        for a, b in zip(starts, stops)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _month_start_sql(month_index: int) -> str:
    return f"make_date({month_index // 12}, {month_index % 12 + 1}, 1)"
