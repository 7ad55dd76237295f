"""Forward-test a screen by selecting its best strategies at a cutoff date and evaluating them out of sample."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.models.classifiers import (
    DEFAULT_MODELS,
    predict_positions,
    fit_models,
    performance_columns,
)
from signalframe.operators.backtest import strategy_return, with_equity_curves
from signalframe.operators.features import (
    BIN_COLUMNS,
    BIN_EDGE_COLUMNS,
    digitize_by_edges,
    lagged_returns,
    moment_features,
)
from signalframe.operators.patterns import build_pattern_table
from signalframe.operators.periods import published
from signalframe.operators.ranking import (
    TOP_PLACES,
    leaderboard,
    with_best_column,
    with_place,
)
from signalframe.operators.series import quote_series
from signalframe.operators.splits import shuffled_split
from signalframe.operators.windows import date_ordered_window, repartition_by_series
from signalframe.plans.screens import get_candidate_columns
from signalframe.session import (
    checkpoint,
    materialize,
    new_scratch_path,
    run_concurrently,
    materialize_parquet,
)
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.reports import write_report, write_leaderboard
from signalframe.sources.tables import read_table

CUTOFF_DATE = dt.date(2023, 1, 1)
RANKING_COLUMNS = ("strat", "performance", "place", "portfolio")
# Maps each portfolio equity column to the per-stock equity column it averages.
PORTFOLIO_CURVES = {
    "portfolio_market": "market_equity",
    "portfolio_equity": "strategy_equity",
}


def run_forward_test(
    quotes: DataFrame, output: str, cut_off: dt.date, top: int = TOP_PLACES
) -> DataFrame:
    """Screen on data available before ``cut_off``, then backtest each stock's best strategy from that date onward.

    The ``top`` highest-ranked stocks form one portfolio and the rest another, both equally weighted and never
    rebalanced. Overwrites ``output`` with the ``leaderboard``, a ``summary.txt`` of both portfolios and the daily
    equity ``curves``. Returns the curves.
    """
    spark = quotes.sparkSession
    keys = ["symbol", *BIN_EDGE_COLUMNS]
    as_of_prices = quote_series(
        published(quotes, before=cut_off).filter(F.col("quote_date") < cut_off)
    )
    features = shuffled_split(moment_features(repartition_by_series(as_of_prices)))
    patterns = repartition_by_series(
        materialize(
            build_pattern_table(
                features, BIN_COLUMNS, keys, train="is_train", periods=["test"]
            )
        )
    )
    fitted_models = materialize(fit_models(patterns, BIN_COLUMNS))
    scores = checkpoint(
        predict_positions(patterns, fitted_models, BIN_COLUMNS)
        .groupBy(*keys)
        .agg(*performance_columns(DEFAULT_MODELS))
    )
    rankings = leaderboard(
        with_best_column(scores, get_candidate_columns(DEFAULT_MODELS))
    )
    rankings = rankings.withColumn(
        "portfolio", F.expr(f"if(place <= {top:d}, 'top', 'rest')")
    )

    holdout_returns = lagged_returns(
        repartition_by_series(quote_series(quotes))
    ).filter(F.col("date") >= cut_off)
    stock_curves = materialize(
        _backtest_top_strategies(
            holdout_returns,
            rankings.selectExpr("stock AS symbol", *BIN_EDGE_COLUMNS, *RANKING_COLUMNS),
            fitted_models,
        )
    )
    portfolio_sizes = rankings.groupBy("portfolio").agg(F.count("*").alias("size"))
    portfolio_curves = materialize(
        _compute_portfolio_curves(stock_curves, portfolio_sizes)
    )
    curves = stock_curves.join(portfolio_curves, ["portfolio", "date"]).select(
        *stock_curves.columns, *PORTFOLIO_CURVES
    )
    with VersionedFolder(spark, output).replacing() as path:
        return run_concurrently(
            spark,
            lambda: materialize_parquet(
                curves.withColumnsRenamed({"symbol": "stock", "date": "quote_date"}),
                f"{path}/curves",
            ),
            lambda: write_leaderboard(rankings, f"{path}/leaderboard"),
            lambda: write_report(
                spark,
                f"{path}/summary.txt",
                _format_summary(portfolio_curves, portfolio_sizes),
            ),
        )[0]


def leaderboard_forward_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily equity curves from 2023 onward for the best pre-2023 strategies and their top-50 portfolio."""
    return run_forward_test(
        read_table(spark, data_dir, "quotes"),
        new_scratch_path(spark, "forward-test"),
        CUTOFF_DATE,
    )


def _backtest_top_strategies(
    returns: DataFrame, best_strategies: DataFrame, fitted_models: DataFrame
) -> DataFrame:
    binned = digitize_by_edges(returns.join(best_strategies, "symbol")).select(
        "symbol", "date", "log_return", *BIN_COLUMNS, *RANKING_COLUMNS
    )
    when_clauses = " ".join(
        f"WHEN 'strat_{name}' THEN pos_{name}" for name in DEFAULT_MODELS
    )
    positions = predict_positions(binned, fitted_models, BIN_COLUMNS).selectExpr(
        "*", f"CASE strat {when_clauses} ELSE 1 END AS position"
    )
    curves = with_equity_curves(
        positions.withColumn("strategy_return", strategy_return())
    )
    return curves.select(
        "symbol", "date", *RANKING_COLUMNS, "position", *PORTFOLIO_CURVES.values()
    )


def _compute_portfolio_curves(
    stock_curves: DataFrame, portfolio_sizes: DataFrame
) -> DataFrame:
    """Average equity per portfolio and date. A stock's equity is 1 before its first row and forward-filled after it."""
    dates = with_place(
        stock_curves.select("date").distinct(), ["date"]
    ).withColumnRenamed("place", "day_no")
    fill_until = F.coalesce(
        F.lead("day_no").over(date_ordered_window()) - 1, F.lit(dates.count())
    )
    intervals = stock_curves.join(dates, "date").withColumn("until", fill_until)
    daily_groups = intervals.withColumn(
        "day_no", F.explode(F.sequence("day_no", "until"))
    ).groupBy("portfolio", "day_no")
    equity_sums = daily_groups.agg(
        F.count("*").alias("n_held"),
        *[
            F.sum(equity_col).alias(equity_col)
            for equity_col in PORTFOLIO_CURVES.values()
        ],
    )
    mean_exprs = [
        f"({equity_col} + (size - n_held)) / size AS {name}"
        for name, equity_col in PORTFOLIO_CURVES.items()
    ]
    return (
        equity_sums.join(portfolio_sizes, "portfolio")
        .join(dates, "day_no")
        .selectExpr("portfolio", "date", *mean_exprs)
    )


def _format_summary(
    portfolio_curves: DataFrame, portfolio_sizes: DataFrame
) -> list[str]:
    final_equity = portfolio_curves.groupBy("portfolio").agg(
        *[F.max_by(name, "date").alias(name) for name in PORTFOLIO_CURVES]
    )
    rows = sorted(
        portfolio_sizes.join(final_equity, "portfolio", "left").fillna(1.0).collect(),
        reverse=True,
    )
    return [
        f"{name}: {size} stocks, market {market:.6f}, strategy {strategy:.6f}"
        for name, size, market, strategy in rows
    ]
