"""Incremental updates to the price and feature tables for new, corrected, late-arriving and withdrawn quotes."""

import datetime as dt
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.features import LAG_COLUMNS, lagged_returns
from signalframe.operators.periods import published
from signalframe.operators.series import (
    BAR_KEY,
    BAR_VERSION_COLUMNS,
    latest_bars,
    quote_series,
    with_quote_names,
)
from signalframe.operators.universe import filter_to_universe
from signalframe.operators.windows import repartition_by_series
from signalframe.session import cached, materialize, new_scratch_path
from signalframe.sources.keyed_table import MONTH_PARTITION_EXPR, KeyedTable
from signalframe.sources.tables import read_table

FEATURES = ["log_return", *LAG_COLUMNS]
# Feature values within this absolute tolerance are treated as unchanged.
FEATURE_TOLERANCE = 1e-12

# Publication date boundaries of the backfill batches, and the order in which the batches arrive.
BACKFILL_BOUNDS = (
    None,
    dt.date(2022, 1, 1),
    dt.date(2023, 1, 1),
    dt.date(2024, 1, 1),
    None,
)
BACKFILL_BATCH_ORDER = (0, 2, 1, 3, 2)
LAST_REFRESH_DATE = dt.date(2024, 1, 1)


def get_close_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table holding each bar's current close price, the batch that inserted it, and its update count."""
    schema = (
        "symbol string, quote_date date, quote_id bigint, close_price double, inserted_by int, n_updates int, "
        "published_at timestamp_ntz"
    )
    # Every update increments n_updates, so it identifies the latest version of a row.
    return KeyedTable(
        spark, store, schema, BAR_KEY, order=["n_updates"], section=MONTH_PARTITION_EXPR
    )


def get_feature_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table of daily log returns and their five lags."""
    schema = ", ".join(
        ["symbol string", "quote_date date", *(f"{name} double" for name in FEATURES)]
    )
    return KeyedTable(spark, store, schema, BAR_KEY, section=MONTH_PARTITION_EXPR)


def run_price_merge(quotes: DataFrame, store: str, batch_no: int) -> None:
    """Upsert a batch of quotes into the close price table. Only new bars and strictly newer versions are written."""
    table = get_close_table(quotes.sparkSession, store)
    version_expr = f"struct({', '.join(BAR_VERSION_COLUMNS)})"
    audit_columns = {
        "inserted_by": f"coalesce(inserted_by, {batch_no:d})",
        "n_updates": "coalesce(n_updates + 1, 0)",
    }
    incoming_df = latest_bars(quotes, [*BAR_VERSION_COLUMNS, "close_price"])
    # Skip caching on the initial load: there is no key lookup, so the incoming rows are read only once.
    with cached(incoming_df) if table.exists() else nullcontext():
        existing_df = table.read(
            matching=incoming_df.select(*BAR_KEY),
            columns=[*BAR_KEY, *BAR_VERSION_COLUMNS, *audit_columns],
        )
        existing_versions_df = existing_df.selectExpr(
            *BAR_KEY, f"{version_expr} AS stored", *audit_columns
        )
        upserts_df = incoming_df.join(
            existing_versions_df, list(BAR_KEY), "left"
        ).filter(f"stored IS NULL OR {version_expr} > stored")
        table.upsert(
            upserts_df.withColumns(
                {name: F.expr(expr) for name, expr in audit_columns.items()}
            )
        )


def run_feature_build(quotes: DataFrame, store: str) -> None:
    """Overwrite the feature table with features computed from ``quotes``."""
    get_feature_table(quotes.sparkSession, store).replace(
        _build_features(repartition_by_series(quote_series(quotes)))
    )


def run_feature_refresh(quotes: DataFrame, store: str, since: dt.date) -> DataFrame:
    """Incrementally refresh the feature table from the full ``quotes`` feed and return the changes.

    Only symbols with quotes published on or after ``since`` are recomputed. Each is compared with the stored rows from
    its earliest affected quote date onward, and only changed rows are written.
    """
    table = get_feature_table(quotes.sparkSession, store)
    recent_quotes_df = published(quotes, since=since)
    affected_symbols_df = materialize(
        recent_quotes_df.groupBy("symbol").agg(
            F.min("quote_date").alias("first_touched")
        )
    )
    in_affected_range = "quote_date >= first_touched"
    recomputed_df = _build_features(
        repartition_by_series(
            filter_to_universe(quote_series(quotes), affected_symbols_df)
        ).join(affected_symbols_df, "symbol")
    ).filter(in_affected_range)
    existing_df = (
        table.read()
        .join(affected_symbols_df, "symbol")
        .filter(in_affected_range)
        .select(*BAR_KEY, F.struct(*FEATURES).alias("old"))
    )
    has_changed = " OR ".join(
        f"abs({name} - old.{name}) > {FEATURE_TOLERANCE}" for name in FEATURES
    )
    change_type_expr = f"CASE WHEN old IS NULL THEN 'insert' WHEN log_return IS NULL THEN 'delete' WHEN {has_changed} THEN 'update' END"
    changes_df = materialize(
        recomputed_df.join(existing_df, list(BAR_KEY), "full")
        .selectExpr(
            "symbol", "quote_date", f"{change_type_expr} AS change_type", *FEATURES
        )
        .filter("change_type IS NOT NULL")
    )
    if not changes_df.isEmpty():
        table.upsert(changes_df, delete_where="change_type = 'delete'")
    return changes_df


def upsert_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored close prices after a backfill with out-of-order batches and one duplicate batch."""
    quotes = read_table(spark, data_dir, "quotes")
    store = new_scratch_path(spark, "close-store")
    for batch_no in BACKFILL_BATCH_ORDER:
        run_price_merge(
            published(quotes, *BACKFILL_BOUNDS[batch_no : batch_no + 2]),
            store,
            batch_no,
        )
    return get_close_table(spark, store).read().drop("published_at")


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of the start of 2024, refresh them, and return the inserts, updates and deletes."""
    quotes = read_table(spark, data_dir, "quotes")
    store = new_scratch_path(spark, "feature-store")
    run_feature_build(published(quotes, before=LAST_REFRESH_DATE), store)
    return run_feature_refresh(quotes, store, since=LAST_REFRESH_DATE)


def _build_features(prices: DataFrame) -> DataFrame:
    return with_quote_names(lagged_returns(prices))
