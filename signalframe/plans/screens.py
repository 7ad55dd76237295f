"""Stock screens: fit classifiers per symbol, select each symbol's best strategy, and rank the symbols.

The standard screen computes bin edges from the full history, splits days randomly and selects the best strategy on the
test set. All three bias results upward, so its leaderboard is not evidence of profitability. The leak-free and
cross-validated screens are more conservative alternatives.
"""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.models.classifiers import (
    DEFAULT_MODELS,
    Models,
    backtest_classifiers,
    classify,
    performance_columns,
)
from signalframe.operators.features import (
    BIN_COLUMNS,
    digitize_by_edges,
    lagged_returns,
    moment_features,
    with_moment_edges,
)
from signalframe.operators.patterns import IS_FITTED, build_pattern_table
from signalframe.operators.periods import filter_trailing_years
from signalframe.operators.ranking import BUY_AND_HOLD, leaderboard, with_best_column
from signalframe.operators.series import quote_series, symbol_series
from signalframe.operators.splits import (
    cross_validation_folds,
    shuffled_split,
    three_way_split,
)
from signalframe.operators.universe import filter_to_universe
from signalframe.operators.windows import SYMBOL_KEYS, repartition_by_series
from signalframe.plans.download import (
    RUN_DATE,
    LOOKBACK_YEARS,
    run_download,
    run_download_matrix,
)
from signalframe.plans.files import unpacked
from signalframe.session import (
    checkpoint,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from signalframe.sources.csv_files import CsvFiles
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.reports import (
    leaderboard_summary,
    write_report,
    write_leaderboard,
    write_table_csv,
)
from signalframe.sources.tables import read_closes, read_table
from signalframe.sources.wide_csv import (
    SHEET_SERIES_KEYS,
    read_matrix_symbols,
    read_matrix,
    read_sheets,
)


def get_candidate_columns(models: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Map each candidate strategy name to its performance column."""
    return {
        BUY_AND_HOLD: f"{prefix}market",
        **{f"strat_{name}": prefix + name for name in models},
    }


def screen(
    prices: DataFrame,
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """Return the fit status and test performance of buy-and-hold and each model, for every series with feature rows."""
    features_df = shuffled_split(
        moment_features(repartition_by_series(prices, keys), keys=keys), keys=keys
    )
    return backtest_classifiers(features_df, BIN_COLUMNS, keys, models).drop("n_train")


def publish_screen(
    prices: DataFrame,
    requested_df: DataFrame,
    output: str,
    keys: Sequence[str] = SYMBOL_KEYS,
    models: Models = DEFAULT_MODELS,
) -> DataFrame:
    """Screen ``prices``, overwrite ``output`` with the results, and return the ranked scores.

    The output contains ``scores``, the ``leaderboard`` CSV, ``summary.txt``, and a ``skipped`` CSV listing every series
    in ``requested_df`` that could not be fitted, with the reason.
    """
    spark = prices.sparkSession
    scores_df = checkpoint(screen(prices, keys, models))
    leaderboard_df = leaderboard(
        with_best_column(
            scores_df.filter(IS_FITTED).drop("status"), get_candidate_columns(models)
        ),
        keys,
    )
    requested_keys_df = requested_df.select(*keys).dropna().distinct()
    status_df = requested_keys_df.join(scores_df, list(keys), "left").fillna(
        "too_short", ["status"]
    )
    skipped_df = status_df.filter(f"NOT ({IS_FITTED})").select(*keys, "status")
    with VersionedFolder(spark, output).replacing() as path:
        run_concurrently(
            spark,
            lambda: leaderboard_df.write.parquet(f"{path}/scores"),
            lambda: write_leaderboard(leaderboard_df, f"{path}/leaderboard"),
            lambda: write_table_csv(skipped_df, f"{path}/skipped"),
            lambda: write_report(
                spark, f"{path}/summary.txt", leaderboard_summary(leaderboard_df)
            ),
        )
    return leaderboard_df


def run_universe_screen(quotes: DataFrame, output: str) -> DataFrame:
    """Screen every symbol in a quote feed and overwrite ``output`` with the leaderboard and its reports."""
    return publish_screen(quote_series(quotes), quotes, output)


def run_sheet_screen(files: CsvFiles, output: str) -> DataFrame:
    """Screen every column in wide-format price files and overwrite ``output`` with the leaderboard and its reports."""
    cells_df = materialize(read_sheets(files))
    return publish_screen(symbol_series(cells_df), cells_df, output, SHEET_SERIES_KEYS)


def run_matrix_screen(spark: SparkSession, matrix: str, output: str) -> DataFrame:
    """Screen every symbol in a saved close price ``matrix`` and overwrite ``output`` with the leaderboard and its reports."""
    path = f"{VersionedFolder(spark, matrix).current()}/matrix"
    return publish_screen(
        symbol_series(read_matrix(spark, path, gaps=False)),
        read_matrix_symbols(spark, path),
        output,
    )


def run_leaderboard(
    universe: DataFrame,
    quotes: DataFrame,
    work: str,
    run_date: dt.date,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Download prices, build the close price matrix and screen it. Completed stages are reused on restart.

    Stage outputs go in a subdirectory of ``work`` keyed by run date and lookback, so other runs never reuse stale data.
    """
    spark = quotes.sparkSession
    run_dir = f"{work}/{run_date}-{years}y"
    download_folder, matrix_folder, screen_folder = (
        VersionedFolder(spark, f"{run_dir}/{name}")
        for name in ("download", "matrix", "screen")
    )
    if not download_folder.live():
        run_download(universe, quotes, download_folder.path, run_date, years)
    if not matrix_folder.live():
        run_download_matrix(spark, download_folder.path, matrix_folder.path)
    if not screen_folder.live():
        return run_matrix_screen(spark, matrix_folder.path, screen_folder.path)
    return spark.read.parquet(f"{screen_folder.current()}/scores")


def universe_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every symbol in the quote feed by the best of three classifiers and buy-and-hold."""
    return run_universe_screen(
        read_table(spark, data_dir, "quotes"), new_scratch_path(spark, "screen")
    )


def matrix_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every column in the price sheets by the best of three classifiers and buy-and-hold."""
    leaderboard_df = run_sheet_screen(
        unpacked(spark, data_dir, "price_sheets"), new_scratch_path(spark, "screen")
    )
    return leaderboard_df.select("file_name", *leaderboard_df.drop("file_name").columns)


def download_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-year leaderboard for listed symbols, first writing their price histories and close price matrix."""
    universe = read_table(spark, data_dir, "universe")
    quotes = read_table(spark, data_dir, "quotes")
    return run_leaderboard(
        universe, quotes, new_scratch_path(spark, "leaderboard"), RUN_DATE
    )


def naive_bayes_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen listed symbols over ten years using only naive Bayes, which is fast because it needs no solver."""
    universe = read_table(spark, data_dir, "universe")
    quotes = read_table(spark, data_dir, "quotes")
    prices = filter_to_universe(
        quote_series(filter_trailing_years(quotes, RUN_DATE, LOOKBACK_YEARS)), universe
    )
    models = {"gauss_nb": DEFAULT_MODELS["gauss_nb"]}
    return publish_screen(
        prices, universe, new_scratch_path(spark, "screen"), models=models
    )


def leak_free_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen without look-ahead bias: fit bins and models on the first 50%, select on the next 25%, test on the rest."""
    split_df = three_way_split(lagged_returns(read_closes(spark, data_dir)))
    binned_df = digitize_by_edges(with_moment_edges(split_df, fit_on="is_train"))
    predictions_df = classify(
        build_pattern_table(
            binned_df, BIN_COLUMNS, train="is_train", periods=["validation", "test"]
        ),
        BIN_COLUMNS,
    )
    performance_aggs = [
        *performance_columns(DEFAULT_MODELS, "validation", "val_"),
        *performance_columns(DEFAULT_MODELS),
    ]
    scores_df = (
        predictions_df.filter(IS_FITTED)
        .groupBy("symbol")
        .agg(F.sum("n_test").alias("n_test"), *performance_aggs)
    )
    validation_columns = get_candidate_columns(DEFAULT_MODELS, "val_")
    best_strategy_df = with_best_column(
        scores_df, get_candidate_columns(DEFAULT_MODELS), judged_by=validation_columns
    )
    return best_strategy_df.select(
        "symbol",
        *validation_columns.values(),
        "strat",
        "n_test",
        "market",
        "performance",
    )


def cross_validated_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate classifiers on five contiguous folds per symbol and return each fold's scores and best strategy."""
    folds_df = cross_validation_folds(
        moment_features(repartition_by_series(read_closes(spark, data_dir), waves=3))
    )
    scores_df = backtest_classifiers(folds_df, BIN_COLUMNS, ["symbol", "fold"]).filter(
        f"{IS_FITTED} AND n_test > 0"
    )
    return with_best_column(scores_df, get_candidate_columns(DEFAULT_MODELS)).drop(
        "status", "n_train", "performance"
    )
