"""Evaluate submitted strategies against the quote feed and submitted forecasts against end-of-day prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.trading import accuracy, log_loss
from signalframe.operators.backtest import (
    STRATEGY_KEYS,
    strategy_return,
    summarize,
    with_equity_curves,
)
from signalframe.operators.ranking import best_strategy, leaderboard, wins_per_strategy
from signalframe.operators.series import quote_series, with_instrument_names
from signalframe.operators.submissions import (
    score_forecasts,
    score_positions,
    select_valid_positions,
    with_buy_and_hold,
)
from signalframe.session import new_scratch_path
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.reports import write_leaderboard
from signalframe.sources.tables import read_closes, read_instrument_prices, read_table

FORECASTER_KEYS = ("symbol", "model_name")


def rank_strategies(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rank symbols by their best strategy, including buy-and-hold over their signal days as a candidate."""
    scored_df = score_positions(
        with_buy_and_hold(select_valid_positions(signals)), quote_series(quotes)
    )
    performance_df = summarize(
        scored_df, ["strategy"], STRATEGY_KEYS
    ).withColumnRenamed("strategy", "performance")
    return leaderboard(best_strategy(performance_df))


def run_strategy_ranking(
    signals: DataFrame, quotes: DataFrame, output: str
) -> DataFrame:
    """Rank the submitted strategies and replace ``output`` with the CSV leaderboard."""
    leaderboard_df = rank_strategies(signals, quotes)
    with VersionedFolder(leaderboard_df.sparkSession, output).replacing() as path:
        write_leaderboard(leaderboard_df, path)
    return leaderboard_df


def strategy_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily returns and equity curve, and the buy-and-hold curve over the same days."""
    returns_df = _load_scored_signals(spark, data_dir).withColumn(
        "strategy_return", strategy_return()
    )
    return with_equity_curves(returns_df, STRATEGY_KEYS).selectExpr(
        "symbol",
        "strat AS strategy",
        "date AS signal_date",
        "strategy_return",
        "strategy_equity",
        "market_equity",
    )


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross return and annualized volatility for each strategy and for buy-and-hold over the same days."""
    metrics = ["n_days", "strategy", "strategy_vol", "market", "market_vol"]
    summary_df = summarize(
        _load_scored_signals(spark, data_dir), metrics, STRATEGY_KEYS
    )
    return summary_df.toDF(
        "symbol",
        "strategy",
        "n_days",
        "performance",
        "volatility",
        "market",
        "market_vol",
    )


def position_and_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long, neutral and short days, and trades including the opening trade, per symbol and strategy."""
    positions_df = select_valid_positions(
        read_table(spark, data_dir, "signals")
    ).distinct()
    counts_df = summarize(
        positions_df, ["n_long", "n_out", "n_short", "n_trades"], STRATEGY_KEYS
    )
    return counts_df.withColumnRenamed("strat", "strategy")


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each strategy matched the daily direction. Only a neutral position matches a zero return."""
    counts_df = summarize(
        _load_scored_signals(spark, data_dir), ["n_hits", "n_misses"], STRATEGY_KEYS
    )
    return counts_df.withColumnRenamed("strat", "strategy").selectExpr(
        "*", "n_hits / (n_hits + n_misses) AS hit_rate"
    )


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by their best submitted strategy or buy-and-hold."""
    signals = read_table(spark, data_dir, "signals")
    quotes = read_table(spark, data_dir, "quotes")
    return run_strategy_ranking(signals, quotes, new_scratch_path(spark, "leaderboard"))


def top_strategy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols for which each winning strategy ranks first, overall and among the top 50 symbols."""
    signals = read_table(spark, data_dir, "signals")
    quotes = read_table(spark, data_dir, "quotes")
    return wins_per_strategy(rank_strategies(signals, quotes))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model per instrument, going long when the up probability exceeds 0.5 and short otherwise."""
    summary_df = summarize(
        _load_scored_forecasts(spark, data_dir),
        ["n_long", "n_short", "market", "strategy"],
        FORECASTER_KEYS,
    )
    return with_instrument_names(summary_df)


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and accuracy of each model's up-day probabilities, per instrument."""
    metrics = [
        F.count("*").alias("n_days"),
        log_loss().alias("log_loss"),
        accuracy().alias("accuracy"),
    ]
    return with_instrument_names(
        _load_scored_forecasts(spark, data_dir).groupBy(*FORECASTER_KEYS).agg(*metrics)
    )


def _load_scored_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_positions(
        select_valid_positions(read_table(spark, data_dir, "signals")),
        read_closes(spark, data_dir),
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_forecasts(
        read_table(spark, data_dir, "forecasts"),
        read_instrument_prices(spark, data_dir),
    )
