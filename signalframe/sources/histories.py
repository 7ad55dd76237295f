"""Read and write downloaded price histories (one CSV file per symbol) and symbol lists (one symbol per line)."""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.text import escape_line, unescape_line
from signalframe.operators.windows import repartition_by_series
from signalframe.session import checkpoint, default_options, get_listing_options
from signalframe.sources.folders import full_uri, list_names, make_folder
from signalframe.sources.quote_files import HEADER_TO_COLUMN
from signalframe.sources.reports import LOSSLESS_CSV_OPTIONS
from signalframe.sources.tables import empty_table

HISTORY_SCHEMA = "Date date, High double, Low double, Open double, Close double, Volume bigint, `Adj Close` double, Name string"
# Spark creates one parser per file, and its 2 MB of default buffers far exceed the size of a price history.
SMALL_BUFFER_OPTIONS = {"inputBufferSize": 2**15, "maxColumns": 256}


def write_by_symbol(bars_df: DataFrame, path: str) -> None:
    """Write bars as CSV, partitioned by symbol and sorted by date, with the symbol in the ``Name`` column.

    On a mounted file system, tasks write the files directly, because Spark's writer may spawn several processes per
    file to set permissions and then commits the partition directories sequentially.
    """
    if full_uri(bars_df.sparkSession, path).startswith("file:"):
        _write_to_mounted_folder(_render_history_csv(bars_df), path)
        return
    columns = [f"{column} AS `{header}`" for header, column in HEADER_TO_COLUMN.items()]
    output_df = bars_df.withColumn("ticker", _safe_folder_name()).selectExpr(
        "ticker", *columns, "symbol AS Name"
    )
    sorted_df = repartition_by_series(output_df, ["ticker"]).sortWithinPartitions(
        "ticker", "Date"
    )
    sorted_df.write.partitionBy("ticker").options(**LOSSLESS_CSV_OPTIONS).csv(path)


def read_histories(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the bars written by :func:`write_by_symbol`, failing if any file does not match the schema."""
    reader = spark.read.schema(HISTORY_SCHEMA).options(
        **LOSSLESS_CSV_OPTIONS, **SMALL_BUFFER_OPTIONS
    )
    with default_options(spark, get_listing_options(spark)):
        df = reader.csv(
            list(paths),
            mode="FAILFAST",
            enforceSchema=False,
            multiLine=True,
            recursiveFileLookup=True,
        )
    columns = [f"`{header}` AS {column}" for header, column in HEADER_TO_COLUMN.items()]
    return df.selectExpr("coalesce(Name, '') AS symbol", *columns)


def write_symbol_list(symbols_df: DataFrame, path: str) -> None:
    """Write symbols as text, one per line. Skip the write if there are no symbols."""
    lines_df = checkpoint(symbols_df.select(escape_line(F.col("symbol")).alias("line")))
    if not lines_df.isEmpty():
        lines_df.write.text(path)


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the symbols written by :func:`write_symbol_list`."""
    if not list_names(spark, path):
        return empty_table(spark, "symbol string")
    return spark.read.text(path).select(unescape_line(F.col("value")).alias("symbol"))


def _render_history_csv(bars_df: DataFrame) -> DataFrame:
    """Return each symbol's ``ticker`` and CSV ``text``. File size is bounded by the number of dates."""
    fields = [
        F.coalesce(F.col(column).cast("string"), F.lit(""))
        for column in HEADER_TO_COLUMN.values()
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct("quote_date", "line")))["line"]
    lines_df = repartition_by_series(bars_df).select(
        "symbol", "quote_date", F.concat_ws(",", *fields).alias("line")
    )
    csv_options = {option: str(value) for option, value in LOSSLESS_CSV_OPTIONS.items()}
    line_suffix = F.concat(
        F.to_csv(F.struct(F.lit(None).cast("string"), "symbol"), csv_options),
        F.lit("\n"),
    )
    header = F.lit(",".join([*HEADER_TO_COLUMN, "Name"]) + "\n")
    files_df = (
        lines_df.groupBy("symbol")
        .agg(sorted_lines.alias("lines"))
        .withColumn("ending", line_suffix)
    )
    csv_text = F.concat(header, F.expr("array_join(lines, ending)"), "ending")
    return files_df.select(_safe_folder_name().alias("ticker"), csv_text.alias("text"))


def _write_to_mounted_folder(files: DataFrame, path: str) -> None:
    """Write one file per ticker under a new ``path``. Each file write is atomic and idempotent on task retry."""
    if list_names(files.sparkSession, path):
        raise FileExistsError(path)
    uri = make_folder(files.sparkSession, path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for ticker, text in zip(batch["ticker"].to_pylist(), batch["text"]):
                partition_dir = f"{root}/ticker={ticker}"
                temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(partition_dir, recursive=False)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{partition_dir}/part-00000.csv")
            yield batch.select(["ticker"])

    files.mapInArrow(write_files, "ticker string").write.format("noop").mode(
        "append"
    ).save()


def _safe_folder_name() -> Column:
    """Return the symbol if it is safe on any file system, otherwise a sanitized prefix plus a hash for uniqueness."""
    hashed = F.expr(
        "left(regexp_replace(symbol, '[^A-Za-z0-9.-]', '_'), 40) || '~' || md5(symbol)"
    )
    return F.when(
        F.col("symbol").rlike(r"\A[A-Z0-9._-]{1,40}\z"), F.col("symbol")
    ).otherwise(hashed)
