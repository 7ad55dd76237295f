"""Clean and deduplicate raw price data into series with one price per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.numbers import is_valid_price
from signalframe.operators.windows import deduplicate_by_key

# The date comes first because feeds arrive nearly in date order, which makes the map-side sort cheap.
BAR_KEY = ("quote_date", "symbol")
BAR_VERSION_COLUMNS = ("published_at", "quote_id")
BAR_VALUE_COLUMNS = (
    "high_price",
    "low_price",
    "open_price",
    "close_price",
    "volume",
    "adj_close",
)
HAS_BAR_KEY = "symbol IS NOT NULL AND quote_date IS NOT NULL"
# Dates are grouped into buckets of consecutive calendar days. Each bucket is encoded as a bitmask, one bit per day.
DATE_BUCKET_DAYS = 32
DATE_BUCKET = f"floor(unix_date(date) / {DATE_BUCKET_DAYS})"
DAY_BIT = f"shiftleft(1L, pmod(unix_date(date), {DATE_BUCKET_DAYS}))"


def latest_bars(
    quotes_df: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest version of each symbol's daily bar, even if its prices are invalid."""
    return deduplicate_by_key(
        quotes_df.filter(HAS_BAR_KEY), BAR_KEY, value_cols, BAR_VERSION_COLUMNS
    ).select("symbol", "quote_date", *value_cols)


def select_close(bars_df: DataFrame, price_col: str = "close_price") -> DataFrame:
    """Project daily bars to the ``(symbol, date, price)`` schema, using ``price_col`` as the price."""
    return bars_df.selectExpr("symbol", "quote_date AS date", f"{price_col} AS price")


def symbol_series(
    prices_df: DataFrame,
    symbols: Sequence[str] | None = None,
    drop_missing: bool = True,
) -> DataFrame:
    """Select the series for ``symbols`` (default: all). Drop invalid prices if ``drop_missing``, else null them."""
    if symbols is not None:
        prices_df = prices_df.filter(F.col("symbol").isin(list(symbols)))
    if drop_missing:
        return prices_df.filter(is_valid_price("price"))
    return prices_df.withColumn(
        "price", F.when(is_valid_price("price"), F.col("price"))
    )


def quote_series(quotes_df: DataFrame) -> DataFrame:
    """Extract closing prices from a quote feed, dropping days whose latest version has no valid close."""
    return symbol_series(select_close(latest_bars(quotes_df, ["close_price"])))


def instrument_series(eod_prices_df: DataFrame, drop_missing: bool = True) -> DataFrame:
    """Return each instrument's deduplicated daily prices, without aligning dates across instruments."""
    prices_df = eod_prices_df.selectExpr(
        "instrument AS symbol", "price_date AS date", "price"
    )
    return (
        symbol_series(prices_df, drop_missing=drop_missing)
        .groupBy("symbol", "date")
        .agg(F.max("price").alias("price"))
    )


def aligned_series(
    eod_prices_df: DataFrame, instruments: Sequence[str] | None = None
) -> DataFrame:
    """Return prices, with their ``sheet``, for dates on which every instrument in that sheet has a valid price.

    ``instruments`` filters the output, but alignment still uses the whole sheet. Counts are aggregated per date bucket
    and only buckets with an incomplete date are joined back, so a wide sheet is never shuffled to a single task.
    """
    prices_df = eod_prices_df.selectExpr(
        "sheet", "instrument AS symbol", "price_date AS date", "price"
    )
    if instruments is not None:
        prices_df = prices_df.join(
            symbol_series(prices_df, instruments).select("sheet").distinct(),
            "sheet",
            "left_semi",
        )
    symbol_counts_df = prices_df.groupBy("sheet").agg(
        F.count_distinct("symbol").alias("n_symbols")
    )
    valid_df = (
        symbol_series(prices_df)
        .filter("sheet IS NOT NULL AND date IS NOT NULL")
        .withColumn("span", F.expr(DATE_BUCKET))
    )
    joined_df = valid_df.join(
        _incomplete_day_masks(valid_df, symbol_counts_df).hint("shuffle_hash"),
        ["sheet", "span"],
        "left",
    )
    complete_df = joined_df.filter(f"(coalesce(incomplete, 0) & {DAY_BIT}) = 0")
    # Including ``span`` in the grouping keys lets deduplication reuse the join's partitioning.
    aligned_df = (
        complete_df.groupBy("sheet", "span", "symbol", "date")
        .agg(F.max("price").alias("price"))
        .drop("span")
    )
    return aligned_df if instruments is None else symbol_series(aligned_df, instruments)


def pivot_close_prices(prices_df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot a small set of symbols to wide format, with one row per observed date and nulls for missing prices."""
    filtered_df = prices_df.filter(F.col("symbol").isin(list(symbols)))
    return (
        filtered_df.groupBy("date").pivot("symbol", list(symbols)).agg(F.max("price"))
    )


def with_quote_names(df: DataFrame) -> DataFrame:
    """Rename columns to match the quote feed schema."""
    return df.withColumnsRenamed({"date": "quote_date", "price": "close_price"})


def with_instrument_names(df: DataFrame) -> DataFrame:
    """Rename columns to match the end-of-day sheet schema."""
    return df.withColumnsRenamed({"symbol": "instrument", "date": "price_date"})


def _incomplete_day_masks(
    prices_df: DataFrame, symbol_counts_df: DataFrame
) -> DataFrame:
    """Return nonzero ``incomplete`` bitmasks per sheet and date bucket, marking days with only some symbols priced."""
    symbol_masks_df = prices_df.groupBy("sheet", "symbol", "span").agg(
        F.expr(f"bit_or({DAY_BIT}) AS days")
    )
    counts_sql = ", ".join(
        f"sum(getbit(days, {day}))" for day in range(DATE_BUCKET_DAYS)
    )
    coverage_df = (
        symbol_masks_df.groupBy("sheet", "span")
        .agg(F.expr(f"array({counts_sql}) AS n_quoted"))
        .join(symbol_counts_df, "sheet")
    )
    mask_sql = " | ".join(
        f"if(n_quoted[{day}] IN (0, n_symbols), 0L, {2**day}L)"
        for day in range(DATE_BUCKET_DAYS)
    )
    return coverage_df.selectExpr("sheet", "span", f"{mask_sql} AS incomplete").filter(
        "incomplete <> 0"
    )
