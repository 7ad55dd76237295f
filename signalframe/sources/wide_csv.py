"""Wide-format price files: a date column, then one column per symbol. In Spark, prices always stay in long format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numbers import is_finite
from signalframe.functions.text import (
    escape_line,
    parse_date,
    parse_number,
    quote_field,
    unescape_line,
    unquote_field,
)
from signalframe.operators.ranking import with_place
from signalframe.operators.windows import deduplicate_by_key
from signalframe.session import materialize
from signalframe.sources.csv_files import CsvFiles

# Each sheet column is a separate series, even if other files contain the same symbol.
SHEET_SERIES_KEYS = ("symbol", "file_name")
# Matches a comma followed by a quoted or unquoted field.
_HEADER_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def read_sheets(files: CsvFiles) -> DataFrame:
    """Unpivot sheets to one ``(file_name, symbol, date, price)`` row per cell; the price is null unless finite.

    Lines with an invalid date or a field count that differs from the header's are dropped. Duplicate dates keep the
    last line, and duplicate symbols keep the first column. Lines are deduplicated before the header join.
    """
    lines = files.lines(F.size).filter("line_no > 1 AND size(fields) = header")
    parsed = lines.withColumns(
        {"date": parse_date(F.expr("fields[0]")), "line": F.array_join("fields", ",")}
    )
    deduplicated = deduplicate_by_key(
        parsed.filter("date IS NOT NULL"), ["date", "file_name"], ["line"], ["line_no"]
    )
    with_headers = deduplicated.join(
        files.headers(_parse_instrument_columns).hint("merge"), "file_name"
    )
    cells = with_headers.withColumn("fields", F.split("line", ",")).selectExpr(
        "*", "inline(header)"
    )
    return cells.select(
        "file_name",
        "symbol",
        "date",
        parse_number(F.expr("fields[index]")).alias("price"),
    )


def write_matrix(prices: DataFrame, path: str) -> None:
    """Write prices as a wide CSV with one row per date, ascending, and one column per symbol. Missing prices are empty.

    The output is range-partitioned by date, so concatenating the part files in name order gives the full table. Only
    the first file has the header. Lines are built from existing prices, without collecting symbols or creating rows
    for missing values. ``prices`` must have one row per symbol and date and is read more than once.
    """
    # Materializing gives Spark the symbol list's size, so a small list is joined without shuffling the prices.
    symbol_index = materialize(
        with_place(prices.select("symbol").distinct(), ["symbol"])
    )
    header_cells = symbol_index.select(
        F.lit(None).cast("date"), "place", quote_field(escape_line(F.col("symbol")))
    )
    # This placeholder ensures the header row (the one with a null date) exists even when there are no symbols.
    placeholder = prices.sparkSession.sql("SELECT date(NULL), 0L, ''")
    price_text = (
        F.when(is_finite("price"), F.col("price").cast("string"))
        .otherwise("")
        .alias("text")
    )
    cells = (
        prices.join(symbol_index, "symbol")
        .select("date", "place", price_text)
        .union(header_cells)
        .union(placeholder)
    )
    rows = cells.repartitionByRange("date").groupBy("date")
    rows = rows.agg(
        F.expr("sort_array(collect_list(struct(int(place) AS place, text))) AS cells")
    )
    commas_expr = "repeat(',', cell.place - if(i = 0, 0, cells[i - 1].place))"
    fields_expr = (
        f"array_join(transform(cells, (cell, i) -> {commas_expr} || cell.text), '')"
    )
    padding_expr = f"repeat(',', {symbol_index.count()} - element_at(cells, -1).place)"
    lines = rows.selectExpr(
        "date",
        f"coalesce(string(date), 'Date') || {fields_expr} || {padding_expr} AS line",
    )
    # The lines are already formatted as CSV; these options write them unchanged.
    passthrough_options = {
        "sep": "\r",
        "quote": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    lines.sortWithinPartitions("date").drop("date").write.options(
        **passthrough_options
    ).csv(path)


def read_matrix(spark: SparkSession, path: str, gaps: bool = True) -> DataFrame:
    """Read :func:`write_matrix` output as ``(symbol, date, price)``, including empty cells if ``gaps`` is true."""
    lines = spark.read.text(path).filter("NOT startswith(value, 'Date')")
    cells = lines.selectExpr(
        "date(substring_index(value, ',', 1)) AS date", "split(value, ',') AS fields"
    )
    cells = cells.selectExpr("date", "posexplode(fields) AS (place, text)").filter(
        "place > 0"
    )
    joined = (cells if gaps else cells.filter("text <> ''")).join(
        materialize(read_matrix_symbols(spark, path)), "place"
    )
    return joined.selectExpr(
        "symbol", "date", "try_cast(nullif(text, '') AS double) AS price"
    )


def read_matrix_symbols(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``symbol`` and its 1-based position, ``place``, from the header written by :func:`write_matrix`."""
    header = spark.read.text(path, pathGlobFilter="part-00000-*").filter(
        "startswith(value, 'Date')"
    )
    fields = header.select(
        F.posexplode(F.regexp_extract_all("value", F.lit(_HEADER_FIELD)))
    )
    return fields.select(
        unescape_line(unquote_field(F.col("col"))).alias("symbol"),
        F.expr("pos + 1 AS place"),
    )


def _parse_instrument_columns(names: Column) -> Column:
    """Return each distinct ``symbol`` in a header with the ``index`` of its first occurrence."""

    def deduplicate(sorted_cols: Column) -> Column:
        return F.filter(
            sorted_cols,
            lambda column, i: ~column["symbol"].eqNullSafe(
                F.get(sorted_cols, i - 1)["symbol"]
            ),
        )

    indexed_cols = F.transform(
        names, lambda name, index: F.struct(name.alias("symbol"), index.alias("index"))
    )
    symbol_cols = F.filter(
        indexed_cols, lambda column: (column["index"] > 0) & (column["symbol"] != "")
    )
    # Wrap the sorted array in a single-element array so that Spark sorts it once rather than on every lookup.
    return F.transform(F.array(F.sort_array(symbol_cols)), deduplicate)[0]
