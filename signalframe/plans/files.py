"""Import, validate and merge folders of CSV price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.series import (
    select_close,
    with_instrument_names,
    with_quote_names,
)
from signalframe.session import (
    materialize,
    new_scratch_path,
    run_concurrently,
    materialize_parquet,
)
from signalframe.sources.csv_files import CsvArchive, CsvFiles, CsvFolder
from signalframe.sources.folders import VersionedFolder, publish_table
from signalframe.sources.quote_files import (
    HEADER_TO_COLUMN,
    IS_BAR,
    read_quote_headers,
    read_quote_lines,
    deduplicate_closes,
    with_file_status,
)
from signalframe.sources.reports import write_table_csv
from signalframe.sources.tables import read_table
from signalframe.sources.wide_csv import read_matrix, read_sheets, write_matrix


def unpacked(spark: SparkSession, data_dir: str, table: str) -> CsvFolder:
    """Extract the files of an archive table into a scratch folder and return the folder."""
    return CsvArchive(read_table(spark, data_dir, table)).unpack(
        new_scratch_path(spark, table)
    )


def run_import(files: CsvFiles, output: str) -> DataFrame:
    """Overwrite ``output`` with a typed table of all bars in the quote files, including duplicates."""
    bars = (
        read_quote_lines(files)
        .filter(IS_BAR)
        .select("file_name", "line_no", "symbol", *HEADER_TO_COLUMN.values())
    )
    return publish_table(bars, output)


def run_validation(files: CsvFiles, output: str) -> DataFrame:
    """Overwrite ``output`` with each file's status and line counts, and quarantine the malformed lines."""
    agg_exprs = {
        "n_bars": F.count("quote_date"),
        "n_malformed": F.count("malformed_text"),
        # Dates have low cardinality, so the set stays small. A distinct count would shuffle and buffer a row per line.
        "n_dates": F.size(F.collect_set("quote_date")),
        "n_priced": F.expr(f"count_if({IS_BAR} AND close_price > 0)"),
    }
    # Null out line_no on valid lines so they aggregate map-side. Only malformed lines form separate groups.
    lines = read_quote_lines(files).withColumn(
        "line_no", F.expr("if(malformed_text IS NULL, NULL, line_no)")
    )
    groups = lines.groupBy("file_name", "has_columns", "line_no", "malformed_text")
    group_counts = materialize(
        groups.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    file_totals = group_counts.groupBy("file_name", "has_columns").agg(
        *[F.sum(name).alias(name) for name in agg_exprs]
    )
    metric_exprs = {
        "n_lines": "n_bars + n_malformed",
        "n_malformed": "n_malformed",
        "n_dates": "n_dates",
        "n_repeats": "n_bars - n_dates",
        "n_bad_close": "n_bars - n_priced",
    }
    statuses = with_file_status(files.names(), file_totals).selectExpr(
        "file_name",
        "status",
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in metric_exprs.items()
        ],
    )
    repeated_text_expr = "array_repeat(malformed_text, int(n_malformed))"
    malformed = group_counts.selectExpr(
        "file_name", "line_no", f"explode({repeated_text_expr}) AS text"
    )
    with VersionedFolder(lines.sparkSession, output).replacing() as path:
        malformed.write.parquet(f"{path}/quarantine")
        return materialize_parquet(statuses, f"{path}/files")


def run_matrix_build(files: CsvFiles, output: str) -> DataFrame:
    """Overwrite ``output`` with a date-by-symbol CSV matrix of the quote files' closes and a list of skipped files."""
    # Deduplicate before materializing: raw lines compress so well in Parquet that each read task would sort millions.
    closes = materialize(select_close(deduplicate_closes(read_quote_lines(files))))
    skipped = with_file_status(files.names(), read_quote_headers(files)).filter(
        "status <> 'ok'"
    )
    spark = closes.sparkSession
    with VersionedFolder(spark, output).replacing() as path:
        run_concurrently(
            spark,
            lambda: write_matrix(closes, f"{path}/matrix"),
            lambda: write_table_csv(
                skipped.select("file_name", "status"), f"{path}/skipped"
            ),
        )
    return read_matrix(spark, f"{path}/matrix")


def scan_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar in the quote files with its file name, line number and the symbol parsed from the file name."""
    return run_import(
        unpacked(spark, data_dir, "quote_files"), new_scratch_path(spark, "bars")
    )


def validate_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quote file's status and its counts of malformed lines, duplicates and missing or invalid closes."""
    return run_validation(
        unpacked(spark, data_dir, "quote_files"), new_scratch_path(spark, "validation")
    )


def build_close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closing-price matrix from the quote files and return every cell, including nulls."""
    cells = run_matrix_build(
        unpacked(spark, data_dir, "quote_files"), new_scratch_path(spark, "matrix")
    )
    return with_quote_names(cells.select("date", "symbol", "price"))


def read_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide price sheets and unpivot them into one long-format table."""
    return with_instrument_names(read_sheets(unpacked(spark, data_dir, "price_sheets")))
