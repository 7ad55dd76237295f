"""Neural network studies: an MLP on binned lagged returns, and an up-day classifier on standardized lagged returns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.trading import (
    NEUTRAL_PROBABILITY,
    accuracy,
    gross_performance,
    log_loss,
    threshold_position,
    up_label,
)
from signalframe.models.classifiers import classify, performance_columns
from signalframe.models.perceptron import Perceptron, with_pooled_position
from signalframe.models.up_network import UpNetwork
from signalframe.operators.backtest import (
    equity_curve,
    strategy_return,
    summarize,
    with_equity_curves,
)
from signalframe.operators.features import (
    BIN_COLUMNS,
    ZSCORE_COLUMNS,
    drop_incomplete,
    lagged_returns,
    moment_features,
    with_zscores,
)
from signalframe.operators.patterns import (
    COUNT_COLUMNS,
    IS_FITTED,
    modal_direction,
    build_pattern_table,
    training_hits,
)
from signalframe.operators.series import aligned_series, with_instrument_names
from signalframe.operators.splits import in_sample, shuffled_split
from signalframe.operators.windows import repartition_by_series, series_window
from signalframe.session import (
    default_options,
    materialize,
    new_scratch_path,
    run_concurrently,
    materialize_parquet,
)
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.reports import write_report, write_table_csv
from signalframe.sources.tables import read_aligned_prices, read_table

TWO_LAYER_MLP = Perceptron(hidden=(250, 250), max_iterations=200)
THREE_LAYER_MLP = Perceptron(hidden=(500, 500, 500), max_iterations=500)
UP_NETWORK = UpNetwork(ZSCORE_COLUMNS)
# Allows DataFrames co-partitioned by series to be joined on series and date without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

SplitFn = Callable[[DataFrame], DataFrame]


def fit_predict_perceptron(
    prices: DataFrame, split_fn: SplitFn, model: Perceptron
) -> DataFrame:
    """Fit one MLP on the pooled training rows of all series and predict daily positions."""
    split_df = split_fn(moment_features(prices))
    features_df = materialize(
        split_df.select(
            "symbol",
            "date",
            "is_train",
            "is_test",
            "log_return",
            "direction",
            *BIN_COLUMNS,
        )
    )
    return with_pooled_position(features_df, BIN_COLUMNS, model, train="is_train")


def fit_predict_up_network(
    prices: DataFrame, split_fn: SplitFn, model: UpNetwork = UP_NETWORK
) -> DataFrame:
    """Fit one up-day network on the pooled training rows of all series and predict daily probabilities and positions."""
    features_df = materialize(_build_standardized_features(prices, split_fn))
    return _with_position(
        model.with_probability(
            features_df, model.fit_pooled(features_df.filter("is_train"))
        )
    )


def publish_network_study(
    predictions_df: DataFrame, columns: Sequence[str], output: str
) -> DataFrame:
    """Overwrite ``output`` with the daily ``curves``, each instrument's final ``performance`` and a fit summary.

    Returns ``columns`` and the market and strategy equity curves for every day.
    """
    spark = predictions_df.sparkSession
    curve_columns = ["symbol", "date", *columns, "market_equity", "strategy_equity"]
    backtest_df = with_equity_curves(
        predictions_df.withColumn("strategy_return", strategy_return()),
        scored="is_test",
    )
    with VersionedFolder(spark, output).replacing() as path:
        curves_df = materialize_parquet(
            backtest_df.select(*curve_columns, "is_test", "log_return"),
            f"{path}/curves",
        )
        performance_df = summarize(
            curves_df.filter("is_test"), ["n_days", "market", "strategy"]
        )
        write_table_csv(with_instrument_names(performance_df), f"{path}/performance")
        write_report(
            spark,
            f"{path}/summary.txt",
            _format_fit_summary(curves_df.filter("is_test")),
        )
    return with_instrument_names(curves_df.select(curve_columns))


def run_network_comparison(
    eod_prices: DataFrame, output: str, instruments: Sequence[str] | None = None
) -> DataFrame:
    """Train and backtest both networks on a random 50/50 split of the days of ``instruments`` (default: all).

    Overwrites ``output`` with the daily ``curves`` and each instrument's final ``performance``, and returns the curves.
    """
    spark = eod_prices.sparkSession
    prices = materialize(aligned_series(eod_prices, instruments).drop("sheet"))
    mlp_df, up_net_df = run_concurrently(
        spark,
        lambda: fit_predict_perceptron(prices, shuffled_split, THREE_LAYER_MLP),
        lambda: fit_predict_up_network(prices, shuffled_split),
    )
    up_net_positions_df = up_net_df.selectExpr(
        "symbol", "date", "probability AS up_probability", "position AS up_net_position"
    )
    positions_df = mlp_df.selectExpr(
        "symbol", "date", "is_train", "log_return", "position AS mlp_position"
    )
    positions_df = repartition_by_series(positions_df).join(
        repartition_by_series(up_net_positions_df).hint("merge"),
        ["symbol", "date"],
        "left",
    )
    return_exprs = {
        "market": "log_return",
        **{name: f"{name}_position * log_return" for name in ("mlp", "up_net")},
    }
    equity_columns = {
        f"{name}_equity": equity_curve(expr, scored="NOT is_train")
        for name, expr in return_exprs.items()
    }
    final_equity_aggs = [
        F.max_by(f"{name}_equity", "price_date").alias(name) for name in return_exprs
    ]
    with VersionedFolder(spark, output).replacing() as path:
        with default_options(spark, COPARTITIONED_JOIN_CONF):
            curves_df = materialize_parquet(
                with_instrument_names(positions_df.withColumns(equity_columns)),
                f"{path}/curves",
            )
        write_table_csv(
            curves_df.filter("NOT is_train")
            .groupBy("instrument")
            .agg(*final_equity_aggs),
            f"{path}/performance",
        )
    return curves_df


def network_holdout_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily equity curves for the three-layer MLP, up-day network and buy-and-hold on the same holdout set."""
    return run_network_comparison(
        read_table(spark, data_dir, "eod_prices"), new_scratch_path(spark, "networks")
    )


def mlp_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily in-sample positions and equity for a two-layer MLP trained on all instruments."""
    predictions_df = fit_predict_perceptron(
        read_aligned_prices(spark, data_dir), in_sample, TWO_LAYER_MLP
    )
    return publish_network_study(
        predictions_df, ["direction", "position"], new_scratch_path(spark, "perceptron")
    )


def mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily positions and holdout equity for a three-layer MLP, using a random 50/50 split."""
    predictions_df = fit_predict_perceptron(
        read_aligned_prices(spark, data_dir), shuffled_split, THREE_LAYER_MLP
    )
    return publish_network_study(
        predictions_df,
        ["is_train", "direction", "position"],
        new_scratch_path(spark, "perceptron"),
    )


def up_net_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily in-sample probabilities, positions and equity for the up-day network trained on all instruments."""
    predictions_df = fit_predict_up_network(
        read_aligned_prices(spark, data_dir), in_sample
    )
    return publish_network_study(
        predictions_df,
        ["is_up", "probability", "position"],
        new_scratch_path(spark, "up-network"),
    )


def up_net_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily probabilities and holdout equity for the up-day network, using a random 50/50 split."""
    predictions_df = fit_predict_up_network(
        read_aligned_prices(spark, data_dir), shuffled_split
    )
    columns = ["is_train", "is_up", "probability", "position"]
    return publish_network_study(
        predictions_df, columns, new_scratch_path(spark, "up-network")
    )


def mlp_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-layer MLP per instrument and return its in-sample hit count and performance.

    For comparison, ``base_hits`` is the best hit count achievable using only the first bin, and ``max_hits`` using all five.
    """
    features_df = in_sample(
        moment_features(
            repartition_by_series(read_aligned_prices(spark, data_dir), waves=8)
        )
    )
    baseline_keys = ["symbol", "bin_1"]
    baseline_position = modal_direction(
        *[F.sum(name).over(series_window(baseline_keys)) for name in COUNT_COLUMNS]
    )
    patterns_df = build_pattern_table(
        features_df, BIN_COLUMNS, periods=["test"]
    ).withColumn("pos_base", baseline_position)
    predictions_df = classify(
        patterns_df, BIN_COLUMNS, models={"strategy": TWO_LAYER_MLP}
    ).filter(IS_FITTED)
    scores_df = predictions_df.groupBy("symbol").agg(
        F.sum("n_test").alias("n_days"),
        F.sum(training_hits("pos_strategy")).alias("n_hits"),
        F.sum(training_hits("pos_base")).alias("base_hits"),
        F.sum(F.greatest(*COUNT_COLUMNS)).alias("max_hits"),
        *performance_columns(["strategy"]),
    )
    return with_instrument_names(scores_df)


def up_net_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an up-day network per instrument and return losses, accuracy, test performance and a constant baseline's loss."""
    features_df = _build_standardized_features(
        read_aligned_prices(spark, data_dir), shuffled_split
    )
    predictions_df = _with_position(UP_NETWORK.fit_each_series(features_df))
    is_test = F.col("is_test")
    up_rate = "(avg(is_up) FILTER (WHERE is_train))"
    scores_df = predictions_df.groupBy("symbol").agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.expr(
            f"-{up_rate} * ln({up_rate}) - (1 - {up_rate}) * ln(1 - {up_rate})"
        ).alias("base_loss"),
        log_loss(where="is_train").alias("train_loss"),
        log_loss(where="is_test").alias("test_loss"),
        accuracy(where="is_test").alias("accuracy"),
        gross_performance(F.when(is_test, F.col("log_return"))).alias("market"),
        gross_performance(F.when(is_test, strategy_return())).alias("strategy"),
    )
    return with_instrument_names(scores_df)


def _build_standardized_features(prices: DataFrame, split_fn: SplitFn) -> DataFrame:
    features_df = drop_incomplete(
        with_zscores(split_fn(lagged_returns(prices)), fit_on="is_train"),
        ZSCORE_COLUMNS,
    )
    return features_df.select(
        "symbol",
        "date",
        "is_train",
        "is_test",
        "log_return",
        up_label().alias("is_up"),
        *ZSCORE_COLUMNS,
    )


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "position", threshold_position(F.col("probability"), NEUTRAL_PROBABILITY)
    )


def _format_fit_summary(predictions_df: DataFrame) -> list[str]:
    if "probability" in predictions_df.columns:
        metrics = {"cross-entropy": log_loss(), "accuracy": accuracy()}
    else:
        metrics = {"accuracy": F.expr("avg(int(position = direction))")}
    return [
        f"{name}: {value}"
        for name, value in zip(metrics, predictions_df.agg(*metrics.values()).first())
    ]
