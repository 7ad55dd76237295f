"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from signalframe import plans
from signalframe.plans import (
    classifiers,
    crossover,
    download,
    feed,
    files,
    forward_test,
    model_store,
    networks,
    regression,
    screens,
    stores,
    study,
    submissions,
)
from signalframe.session import get_session
from signalframe.sources.csv_files import CsvArchive, CsvFolder
from signalframe.sources.folders import publish_table
from signalframe.sources.tables import SCHEMAS
from signalframe.streaming import jobs
from signalframe.streaming.runner import read_table_stream

STREAM_TABLES = {"quote_stream": "quotes", "signal_stream": "signals"}
OPTION_TYPES = {int: int, dt.date: dt.date.fromisoformat}
OPTION_HELP = {
    **{name: f"Parquet path of the {name} table" for name in SCHEMAS},
    **{
        name: f"folder in which Parquet files of {table} land"
        for name, table in STREAM_TABLES.items()
    },
    "files": "folder of CSV files",
    "source": "Parquet path of a table of (file_name, csv_text) rows",
    "studies": f"comma-separated choice of {', '.join(study.STUDIES)}; by default all",
    "instruments": "comma-separated instruments to study, still aligned on their whole sheets; by default all",
    "every": "keep running with a batch per interval, such as '1 minute'; without it, stop once caught up",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the plan and streaming job modules, keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "signalframe.plans.")
    ]
    return {
        name: function
        for module in [*modules, jobs]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a standard query on the tables in a data directory, optionally writing the result to ``output``."""
    result = discover_queries()[name](spark, data_dir)
    return publish_table(result, output) if output else result


JOBS = {
    "query": run_query,
    "download": download.run_download,
    "retry": download.run_retry,
    "download-matrix": download.run_download_matrix,
    "download-folder": download.run_folder_download,
    "leaderboard": screens.run_leaderboard,
    "clean": feed.run_cleaning,
    "import-files": files.run_import,
    "validate-files": files.run_validation,
    "matrix": files.run_matrix_build,
    "screen": screens.run_universe_screen,
    "screen-matrix": screens.run_matrix_screen,
    "screen-sheets": screens.run_sheet_screen,
    "forward-test": forward_test.run_forward_test,
    "sheet-crossover": crossover.run_sheet_crossover,
    "study": study.run_studies,
    "ols-fits": regression.run_ols_fits,
    "classifier-curves": classifiers.run_classifier_curves,
    "compare-networks": networks.run_network_comparison,
    "fit-models": model_store.run_model_fit,
    "refresh-models": model_store.run_model_refresh,
    "next-day": model_store.run_next_day,
    "rank-strategies": submissions.run_strategy_ranking,
    "merge-prices": stores.run_price_merge,
    "build-features": stores.run_feature_build,
    "refresh-features": stores.run_feature_refresh,
    "live-bars": jobs.run_live_bars,
    "live-files": jobs.run_live_files,
    "live-profile": jobs.run_live_profile,
    "live-crossover": jobs.run_live_crossover,
    "live-scoring": jobs.run_live_scoring,
    "live-scoreboard": jobs.run_live_scoreboard,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose subcommands mirror the function signatures in :data:`JOBS`."""
    parser = argparse.ArgumentParser(
        prog="signalframe", description="Trading-signal research as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in inspect.signature(job).parameters.values():
            if param.name != "spark":
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=OPTION_TYPES.get(param.annotation, str),
                    required=param.default is param.empty,
                    default=param.default,
                    choices=(
                        sorted(discover_queries())
                        if (job, param.name) == (run_query, "name")
                        else None
                    ),
                    help=OPTION_HELP.get(param.name),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result, if any."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("signalframe").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    spark = get_session(f"signalframe {options['job']}")
    result = job(
        **{
            name: _resolve_argument(spark, name, options.get(name))
            for name in inspect.signature(job).parameters
        }
    )
    if result is not None:
        result.show(truncate=False)


def _resolve_argument(spark: SparkSession, name: str, value: object) -> object:
    """Convert a CLI option to a job argument: open input paths, parse lists and pass other values through."""
    if name == "spark":
        return spark
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(value)
    if name in STREAM_TABLES:
        return read_table_stream(spark, value, STREAM_TABLES[name])
    if name == "files":
        return CsvFolder(spark, value)
    if name == "source":
        return lambda: CsvArchive(spark.read.parquet(value))
    if name == "instruments" and isinstance(value, str):
        return value.split(",")
    if name == "studies" and isinstance(value, str):
        return {
            study_name: study.STUDIES[study_name] for study_name in value.split(",")
        }
    return value
