"""Download price histories for the symbol universe from the quote feed and retry failed symbols."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.backtest import union_results
from signalframe.operators.periods import published, filter_trailing_years
from signalframe.operators.series import select_close
from signalframe.operators.universe import (
    ingest_universe,
    distinct_symbols,
    missing_symbols,
    filter_to_universe,
)
from signalframe.plans.files import run_matrix_build, run_validation
from signalframe.session import materialize, new_scratch_path, run_concurrently
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.histories import (
    read_histories,
    read_symbol_list,
    write_by_symbol,
    write_symbol_list,
)
from signalframe.sources.quote_files import (
    QUOTE_FILE_SUFFIX,
    is_file_safe_symbol,
    render_quote_files,
)
from signalframe.sources.tables import read_table
from signalframe.sources.wide_csv import write_matrix

RUN_DATE = dt.date(2024, 2, 29)
LOOKBACK_YEARS = 10


def run_download(
    universe: DataFrame,
    quotes: DataFrame,
    output: str,
    run_date: dt.date,
    years: int = LOOKBACK_YEARS,
) -> None:
    """Overwrite ``output`` with the history of each symbol in ``universe`` and a list of failed symbols.

    A symbol is marked as failed only if it has no data; a write error fails the whole job.
    """
    with VersionedFolder(quotes.sparkSession, output).replacing() as path:
        _fetch(universe, quotes, path, run_date, years)


def run_retry(
    quotes: DataFrame, output: str, run_date: dt.date, years: int = LOOKBACK_YEARS
) -> None:
    """Append histories for failed symbols that now have data, leaving existing histories unchanged.

    The feed is scanned once and filtered to the failed symbols before further processing.
    """
    spark = quotes.sparkSession
    failed = materialize(read_latest_failures(spark, output))
    retry_quotes = materialize(
        filter_to_universe(filter_trailing_years(quotes, run_date, years), failed)
    )
    if not retry_quotes.isEmpty():
        with VersionedFolder(spark, output).extending() as path:
            _fetch(failed, retry_quotes, path, run_date, years)


def run_download_matrix(spark: SparkSession, download: str, output: str) -> None:
    """Overwrite ``output`` with a date-by-symbol CSV matrix of closing prices from a completed ``download``."""
    closes = materialize(select_close(read_downloaded_bars(spark, download)))
    with VersionedFolder(spark, output).replacing() as path:
        write_matrix(closes, f"{path}/matrix")


def run_folder_download(
    universe: DataFrame,
    quotes: DataFrame,
    folder: str,
    matrix: str,
    run_date: dt.date,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Download quote files into a flat ``folder``, validate it, and overwrite ``matrix`` with its closing prices.

    The file jobs read the folder directly. Each file is written atomically and overwrites any file of the same name;
    other files are preserved. The ``validation`` results and ``failed`` symbol list are written under ``matrix``.
    Returns the status of each symbol in ``universe``, with counts for its file and its matrix column.
    """
    spark = quotes.sparkSession
    files = render_quote_files(
        ingest_universe(universe.filter(is_file_safe_symbol()), quotes, run_date, years)
    ).unpack(folder)
    feed_symbols = distinct_symbols(
        filter_trailing_years(quotes, run_date, years)
    ).withColumn("has_name", is_file_safe_symbol())
    status_expr = "CASE WHEN has_name IS NULL THEN 'no_data' WHEN has_name THEN 'written' ELSE 'bad_name' END AS status"
    universe_symbols = distinct_symbols(universe).join(feed_symbols, "symbol", "left")
    symbols = materialize(
        universe_symbols.selectExpr(
            "symbol",
            status_expr,
            f"if(has_name, symbol || '{QUOTE_FILE_SUFFIX}', NULL) AS file_name",
        )
    )
    with VersionedFolder(spark, f"{matrix}/failed").replacing() as path:
        write_symbol_list(symbols.filter("status <> 'written'"), path)
    validation, cells = run_concurrently(
        spark,
        lambda: run_validation(files, f"{matrix}/validation"),
        lambda: run_matrix_build(files, matrix),
    )
    # Scalar aggregates buffer one row per matrix column; max over a struct would sort all cells first.
    closes = cells.filter("price IS NOT NULL").withColumnRenamed(
        "symbol", "matrix_column"
    )
    column_stats = closes.groupBy("matrix_column").agg(
        F.count("*").alias("n_closes"),
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("last_close"),
    )
    written = symbols.join(
        validation.select("file_name", "n_lines", "n_bad_close"), "file_name"
    )
    written = written.withColumn(
        "matrix_column", F.substring_index("file_name", "_", 1)
    )
    written = written.join(column_stats, "matrix_column", "left").fillna(
        {"n_closes": 0}
    )
    return symbols.join(
        written.select("symbol", "n_lines", "n_bad_close", *column_stats.columns),
        "symbol",
        "left",
    )


def read_downloaded_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read all bars from a download, including its retries."""
    return read_histories(
        spark, [f"{path}/histories" for path in VersionedFolder(spark, output).live()]
    )


def read_latest_failures(spark: SparkSession, output: str) -> DataFrame:
    """Read the symbols that failed in the latest download attempt."""
    return read_symbol_list(spark, f"{VersionedFolder(spark, output).current()}/failed")


def download_status(spark: SparkSession, output: str) -> DataFrame:
    """Summarize each symbol's stored bars and status: 'loaded' (first attempt), 'recovered' (retry) or 'failed'."""
    attempts = [
        read_histories(spark, [f"{path}/histories"]).withColumn(
            "status", F.lit("recovered" if retry_no else "loaded")
        )
        for retry_no, path in enumerate(VersionedFolder(spark, output).live())
    ]
    history_stats = (
        union_results(*attempts)
        .groupBy("symbol", "status")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.max_by("close_price", "quote_date").alias("last_close"),
        )
    )
    failed = read_latest_failures(spark, output).selectExpr(
        "symbol", "'failed' AS status", "0L AS n_bars"
    )
    return history_stats.unionByName(failed, allowMissingColumns=True)


def download_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download ten years of daily bars for the universe and read back the written histories."""
    output = new_scratch_path(spark, "download")
    run_download(
        read_table(spark, data_dir, "universe"),
        read_table(spark, data_dir, "quotes"),
        output,
        RUN_DATE,
    )
    return read_downloaded_bars(spark, output)


def download_quote_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download ten years of quotes into a folder, build the price matrix and return each symbol's status."""
    universe = read_table(spark, data_dir, "universe")
    quotes = read_table(spark, data_dir, "quotes")
    scratch_dir = new_scratch_path(spark, "download")
    return run_folder_download(
        universe, quotes, f"{scratch_dir}/files", f"{scratch_dir}/matrix", RUN_DATE
    )


def failed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the list of universe symbols with no quotes in the ten-year lookback window."""
    path = new_scratch_path(spark, "failed")
    lookback_quotes = filter_trailing_years(
        read_table(spark, data_dir, "quotes"), RUN_DATE, LOOKBACK_YEARS
    )
    write_symbol_list(
        missing_symbols(read_table(spark, data_dir, "universe"), lookback_quotes), path
    )
    return read_symbol_list(spark, path)


def retry_failed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's status after a download as of the end of the run date and a retry against the full feed."""
    quotes = read_table(spark, data_dir, "quotes")
    output = new_scratch_path(spark, "download")
    as_of_quotes = published(quotes, before=RUN_DATE + dt.timedelta(days=1))
    run_download(
        read_table(spark, data_dir, "universe"), as_of_quotes, output, RUN_DATE
    )
    run_retry(quotes, output, RUN_DATE)
    return download_status(spark, output)


def _fetch(
    symbols: DataFrame, quotes: DataFrame, path: str, run_date: dt.date, years: int
) -> None:
    bars = ingest_universe(symbols, quotes, run_date, years)
    failed = missing_symbols(symbols, filter_trailing_years(quotes, run_date, years))
    run_concurrently(
        quotes.sparkSession,
        lambda: write_by_symbol(bars, f"{path}/histories"),
        lambda: write_symbol_list(failed, f"{path}/failed"),
    )
