"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory, and their price series.

Price series are returned partitioned by symbol, ready for window functions.
"""

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.series import aligned_series, instrument_series, quote_series
from signalframe.operators.windows import repartition_by_series

SCHEMAS = {
    "quotes": (
        "quote_id bigint, symbol string, quote_date date, high_price double, low_price double, open_price double, "
        "close_price double, volume bigint, adj_close double, published_at timestamp_ntz"
    ),
    "universe": "symbol string",
    "quote_files": "file_name string, csv_text string",
    "price_sheets": "file_name string, csv_text string",
    "eod_prices": "instrument string, price_date date, price double, sheet string",
    "signals": "symbol string, strategy string, signal_date date, stance int",
    "forecasts": "instrument string, model_name string, forecast_date date, up_probability double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the close price series from the quote feed."""
    return repartition_by_series(quote_series(read_table(spark, data_dir, "quotes")))


def read_instrument_prices(
    spark: SparkSession, data_dir: str, drop_missing: bool = True
) -> DataFrame:
    """Read the end-of-day price series without aligning dates across instruments."""
    return repartition_by_series(
        instrument_series(read_table(spark, data_dir, "eod_prices"), drop_missing)
    )


def read_aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the end-of-day price series, keeping only dates on which every instrument in the sheet has a price."""
    return repartition_by_series(
        aligned_series(read_table(spark, data_dir, "eod_prices")).drop("sheet")
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
