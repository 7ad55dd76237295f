"""Run all instrument studies and compare their results."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numbers import PERFORMANCE_DIGITS
from signalframe.functions.trading import outperformance
from signalframe.models.classifiers import DEFAULT_MODELS, classify
from signalframe.operators.backtest import (
    STRATEGY_KEYS,
    union_results,
    unpivot_positions,
    strategy_return,
    summarize,
    with_equity_curves,
)
from signalframe.operators.series import (
    aligned_series,
    instrument_series,
    symbol_series,
    with_instrument_names,
)
from signalframe.operators.splits import in_sample, shuffled_split
from signalframe.operators.windows import repartition_by_series
from signalframe.plans.classifiers import (
    FIVE_BINARY,
    FIVE_DIGITIZED,
    RANDOM,
    SEQUENTIAL,
    TWO_BINARY,
)
from signalframe.plans.clusters import cluster_days
from signalframe.plans.crossover import backtest_crossover, search_windows, top_windows
from signalframe.plans.networks import (
    THREE_LAYER_MLP,
    TWO_LAYER_MLP,
    fit_predict_perceptron,
    fit_predict_up_network,
)
from signalframe.plans.patterns import frequency_days
from signalframe.plans.regression import ols_days
from signalframe.session import materialize, new_scratch_path, run_concurrently
from signalframe.sources.folders import publish_table, get_or_create_table
from signalframe.sources.tables import (
    read_aligned_prices,
    read_instrument_prices,
    read_table,
)

RESULT_COLUMNS = ("symbol", "strat", "n_days", "market", "strategy")


class StudyPrices:
    """Unaligned and date-aligned price inputs for the studies. Each is materialized once, on first access."""

    def __init__(self, eod_prices: DataFrame, instruments: Sequence[str] | None = None):
        self._plans = {
            "own_dates": symbol_series(instrument_series(eod_prices), instruments),
            "aligned": aligned_series(eod_prices, instruments),
        }
        self._stored: dict[str, DataFrame] = {}
        self._lock = Lock()

    @property
    def own_dates(self) -> DataFrame:
        return self._view("own_dates")

    @property
    def aligned(self) -> DataFrame:
        return self._view("aligned")

    def _view(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._stored:
                self._stored[name] = materialize(
                    self._plans[name].select("symbol", "date", "price")
                )
        return self._stored[name]


def _with_strategy_name(df: DataFrame, strategy_name: str) -> DataFrame:
    return df.withColumn("strat", F.lit(strategy_name))


def _compute_ols_positions(prices: DataFrame) -> DataFrame:
    return ols_days(prices).withColumn("strat", F.expr("'ols_' || target"))


def _summarize_performance(positions_df: DataFrame) -> DataFrame:
    return summarize(positions_df, ["n_days", "market", "strategy"], STRATEGY_KEYS)


def _summarize_test_performance(
    positions_df: DataFrame, strategy_name: str
) -> DataFrame:
    return _summarize_performance(
        _with_strategy_name(positions_df.filter("is_test"), strategy_name)
    )


def _unpivot_model_scores(scores_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in DEFAULT_MODELS)
    return scores_df.selectExpr(
        "symbol",
        "n_test AS n_days",
        "market",
        f"stack({len(DEFAULT_MODELS)}, {stack_args}) AS (strat, strategy)",
    )


Studies = Mapping[str, Callable[[StudyPrices], DataFrame]]

# Each study returns at least RESULT_COLUMNS for every instrument it can score.
STUDIES: Studies = {
    "sma_backtest": lambda prices: _with_strategy_name(
        backtest_crossover(prices.own_dates), "sma"
    ),
    "sma_top_parameters": lambda prices: _with_strategy_name(
        top_windows(search_windows(prices.own_dates), 1), "sma_best"
    ),
    "ols_backtest": lambda prices: _summarize_performance(
        _compute_ols_positions(prices.aligned)
    ),
    "cluster_backtest": lambda prices: _summarize_performance(
        _with_strategy_name(cluster_days(prices.aligned), "cluster")
    ),
    "frequency_backtest": lambda prices: _summarize_performance(
        _with_strategy_name(frequency_days(prices.aligned), "frequency")
    ),
    "classify_two_binary": lambda prices: _unpivot_model_scores(
        TWO_BINARY.backtest(prices.aligned)
    ),
    "classify_five_binary": lambda prices: _unpivot_model_scores(
        FIVE_BINARY.backtest(prices.aligned)
    ),
    "classify_five_digitized": lambda prices: _unpivot_model_scores(
        FIVE_DIGITIZED.backtest(prices.aligned)
    ),
    "classify_sequential": lambda prices: _unpivot_model_scores(
        SEQUENTIAL.backtest(prices.aligned)
    ),
    "classify_random": lambda prices: _unpivot_model_scores(
        RANDOM.backtest(prices.aligned)
    ),
    "mlp_in_sample": lambda prices: _summarize_test_performance(
        fit_predict_perceptron(prices.aligned, in_sample, TWO_LAYER_MLP), "mlp"
    ),
    "mlp_holdout": lambda prices: _summarize_test_performance(
        fit_predict_perceptron(prices.aligned, shuffled_split, THREE_LAYER_MLP), "mlp"
    ),
    "up_net_in_sample": lambda prices: _summarize_test_performance(
        fit_predict_up_network(prices.aligned, in_sample), "up_net"
    ),
    "up_net_holdout": lambda prices: _summarize_test_performance(
        fit_predict_up_network(prices.aligned, shuffled_split), "up_net"
    ),
}


def run_studies(
    eod_prices: DataFrame,
    work: str,
    studies: Studies = STUDIES,
    instruments: Sequence[str] | None = None,
) -> DataFrame:
    """Run every study and write one combined table. Results are saved in ``work``, so a restart skips completed studies.

    Each subset of ``instruments`` uses its own subdirectory, so results from a different subset are never reused.
    """
    spark = eod_prices.sparkSession
    prices = StudyPrices(eod_prices, instruments)
    if instruments is not None:
        work = f"{work}/chosen-{hashlib.sha256(repr(sorted(set(instruments))).encode()).hexdigest()[:16]}"

    def run_study(name: str) -> DataFrame:
        result_df = get_or_create_table(
            spark,
            f"{work}/studies/{name}",
            lambda: studies[name](prices).select(*RESULT_COLUMNS),
        )
        return result_df.withColumn("study", F.lit(name))

    result_dfs = run_concurrently(
        spark, *[partial(run_study, name) for name in studies]
    )
    combined_df = union_results(*result_dfs).selectExpr(
        "symbol AS instrument",
        "study",
        "strat AS strategy",
        "n_days",
        "market",
        "strategy AS performance",
    )
    return publish_table(combined_df, f"{work}/combined")


def full_instrument_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy-and-hold and strategy performance per instrument for every rule, regression, classifier and network."""
    return run_studies(
        read_table(spark, data_dir, "eod_prices"), new_scratch_path(spark, "study")
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much the crossover, both regressions and the pattern rule beat buy-and-hold."""
    aligned_df = read_aligned_prices(spark, data_dir)
    results_df = union_results(
        _with_strategy_name(
            backtest_crossover(read_instrument_prices(spark, data_dir)), "sma"
        ).select(*RESULT_COLUMNS),
        _summarize_performance(_compute_ols_positions(aligned_df)),
        _summarize_performance(
            _with_strategy_name(frequency_days(aligned_df), "frequency")
        ),
    )
    return (
        results_df.withColumn("margin", outperformance())
        .groupBy("strat")
        .agg(
            F.count("*").alias("n_instruments"),
            F.expr("count_if(margin > 0)").alias("n_beat_market"),
            F.expr(f"count_if(round(strategy, {PERFORMANCE_DIGITS}) > 1)").alias(
                "n_profitable"
            ),
            F.expr("exp(avg(ln(market)))").alias("mean_market"),
            F.expr("exp(avg(ln(strategy)))").alias("mean_strategy"),
            F.expr("min_by(symbol, struct(-margin, symbol))").alias("best_instrument"),
        )
    )


def model_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily positions and equity for plotting the regressions, clusters, pattern rule and random-split classifiers."""
    prices = materialize(read_aligned_prices(spark, data_dir))
    position_columns = {name: F.col(f"pos_{name}") for name in DEFAULT_MODELS}
    predictions_df = RANDOM.test_days(prices, classify).select(
        "symbol", "date", "log_return", *position_columns.values()
    )
    position_dfs = [
        _compute_ols_positions(repartition_by_series(prices)),
        _with_strategy_name(cluster_days(prices), "cluster"),
        _with_strategy_name(frequency_days(repartition_by_series(prices)), "frequency"),
        unpivot_positions(repartition_by_series(predictions_df), position_columns),
    ]
    # Compute equity curves before the union, while each DataFrame is still partitioned by series, to avoid another shuffle.
    return_column = strategy_return().alias("strategy_return")
    return_dfs = [
        df.select(*STRATEGY_KEYS, "date", "position", "log_return", return_column)
        for df in position_dfs
    ]
    return with_instrument_names(
        union_results(*[with_equity_curves(df, STRATEGY_KEYS) for df in return_dfs])
    )
