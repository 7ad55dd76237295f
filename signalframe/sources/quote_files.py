"""Parse and render per-symbol quote files (``<symbol>_data.csv``), resolving columns by header name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.text import parse_date, parse_number, parse_whole_number
from signalframe.operators.series import BAR_KEY
from signalframe.operators.windows import deduplicate_by_key, repartition_by_series
from signalframe.sources.csv_files import MAX_NAME_BYTES, CsvArchive, CsvFiles

QUOTE_FILE_SUFFIX = "_data.csv"
# Maps the provider's header names, in their usual order, to column names.
HEADER_TO_COLUMN = {
    "Date": "quote_date",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Close": "close_price",
    "Volume": "volume",
    "Adj Close": "adj_close",
}
# Deduplication priority per symbol and date: shortest file name, then first name in sort order, then last line.
CLOSE_PRECEDENCE = ("length(file_name)", "file_name", "-line_no")
IS_BAR = "quote_date IS NOT NULL"
_HAS_REQUIRED_COLUMNS = "header.quote_date > 0 AND header.close_price > 0"


def locate_columns(names: Column) -> Column:
    """Return the header's field count (``width``) and each known column's first 1-based position, or 0 if absent."""
    positions = [
        F.array_position(names, header).cast("int").alias(column)
        for header, column in HEADER_TO_COLUMN.items()
    ]
    return F.struct(F.size(names).alias("width"), *positions)


def read_quote_headers(files: CsvFiles) -> DataFrame:
    """Check whether each non-empty quote file has the required Date and Close columns (``has_columns``)."""
    return files.headers(locate_columns, QUOTE_FILE_SUFFIX).selectExpr(
        "file_name", f"{_HAS_REQUIRED_COLUMNS} AS has_columns"
    )


def read_quote_lines(files: CsvFiles) -> DataFrame:
    """Read all quote files in a directory or archive and parse them with :func:`parse_quote_lines`."""
    return parse_quote_lines(files.lines(locate_columns, QUOTE_FILE_SUFFIX))


def parse_quote_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV fields into typed columns, using the header positions from :func:`locate_columns`.

    A line is a bar if its file has the Date and Close columns (``has_columns``), its field count matches the header,
    and its date is valid. Other lines get a null ``quote_date``. Malformed data lines in files with a valid header
    keep their raw text in ``malformed_text``.
    """

    def get_field(column: str) -> Column:
        return F.expr(f"get(fields, header.{column} - 1)")

    is_complete = F.expr(f"{_HAS_REQUIRED_COLUMNS} AND size(fields) = header.width")
    value_columns = [
        (parse_whole_number if column == "volume" else parse_number)(
            get_field(column)
        ).alias(column)
        for column in HEADER_TO_COLUMN.values()
        if column != "quote_date"
    ]
    parsed_df = lines_df.select(
        "file_name",
        "line_no",
        F.substring_index("file_name", "_", 1).alias("symbol"),
        F.when(is_complete, parse_date(get_field("quote_date"))).alias("quote_date"),
        *value_columns,
        F.expr(_HAS_REQUIRED_COLUMNS).alias("has_columns"),
        "fields",
    )
    malformed_expr = "if(has_columns AND line_no > 1 AND quote_date IS NULL, nullif(array_join(fields, ','), ''), NULL)"
    return parsed_df.withColumn("malformed_text", F.expr(malformed_expr)).drop("fields")


def deduplicate_closes(parsed_df: DataFrame) -> DataFrame:
    """Return one close price (possibly null) per symbol and date, with its source file and line number."""
    value_columns = ["close_price", "file_name", "line_no"]
    return deduplicate_by_key(
        parsed_df.filter(IS_BAR), BAR_KEY, value_columns, CLOSE_PRECEDENCE, F.min_by
    )


def with_file_status(names: DataFrame, file_summary_df: DataFrame) -> DataFrame:
    """Left join all file names to a summary with one row per file read, and derive ``status`` from ``has_columns``."""
    status_expr = f"""CASE WHEN NOT endswith(file_name, '{QUOTE_FILE_SUFFIX}') THEN 'ignored' WHEN has_columns IS NULL THEN 'empty'
                      WHEN has_columns THEN 'ok' ELSE 'bad_header' END"""
    return names.join(file_summary_df, "file_name", "left").withColumn(
        "status", F.expr(status_expr)
    )


def is_file_safe_symbol() -> Column:
    """Check whether ``symbol`` is safe to use in a file name and as an unquoted CSV field."""
    has_valid_length = (
        F.octet_length("symbol") + len(QUOTE_FILE_SUFFIX) <= MAX_NAME_BYTES
    )
    return has_valid_length & ~F.col("symbol").rlike(r"[/,\x00-\x1F\x7F]")


def render_quote_files(bars_df: DataFrame) -> CsvArchive:
    """Render one date-sorted CSV per symbol, with the symbol as ``Name``. The number of dates bounds its size."""
    fields = [
        F.coalesce(F.col(column).cast("string"), F.lit(""))
        for column in [*HEADER_TO_COLUMN.values(), "symbol"]
    ]
    lines = F.sort_array(
        F.collect_list(F.struct("quote_date", F.concat_ws(",", *fields).alias("line")))
    )["line"]
    csv_text = F.concat_ws(
        "\n", F.lit(",".join([*HEADER_TO_COLUMN, "Name"])), lines, F.lit("")
    )
    files_df = (
        repartition_by_series(bars_df).groupBy("symbol").agg(csv_text.alias("csv_text"))
    )
    return CsvArchive(
        files_df.withColumn("file_name", F.concat("symbol", F.lit(QUOTE_FILE_SUFFIX)))
    )
