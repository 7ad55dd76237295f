"""Validate externally submitted positions and forecasts and join them to market returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.trading import (
    NEUTRAL_PROBABILITY,
    threshold_position,
    up_label,
)
from signalframe.operators.features import daily_returns
from signalframe.operators.ranking import BUY_AND_HOLD
from signalframe.operators.windows import repartition_by_series


def select_valid_positions(signals_df: DataFrame) -> DataFrame:
    """Select long, flat and short signals as ``(symbol, strat, date, position)``, keeping duplicates."""
    valid_df = signals_df.filter("stance BETWEEN -1 AND 1")
    return valid_df.selectExpr(
        "symbol", "strategy AS strat", "signal_date AS date", "stance AS position"
    )


def with_buy_and_hold(positions_df: DataFrame) -> DataFrame:
    """Add a long position under the reserved buy-and-hold name for each row of the other strategies.

    Deduplicating the result leaves one benchmark row per symbol and date.
    """
    return positions_df.filter(F.col("strat") != BUY_AND_HOLD).selectExpr(
        "symbol",
        "date",
        f"stack(2, strat, position, '{BUY_AND_HOLD}', 1) AS (strat, position)",
    )


def market_returns(prices_df: DataFrame) -> DataFrame:
    """Compute the daily returns used to score positions, as ``(symbol, date, log_return, direction)``."""
    return daily_returns(repartition_by_series(prices_df)).select(
        "symbol", "date", "log_return", "direction"
    )


def score_positions(positions_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Deduplicate positions and inner join them to the same day's market returns.

    Including the date in the join key mitigates symbol skew. The hint requests a sort-merge join because both sides
    grow with the data and compress so well that file size estimates could trigger a broadcast of millions of rows.
    """
    return positions_df.distinct().join(
        market_returns(prices_df).hint("merge"), ["symbol", "date"]
    )


def score_forecasts(forecasts_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Inner join distinct forecasts with valid probabilities to market returns, adding ``position`` and ``is_up``."""
    valid_df = forecasts_df.filter("up_probability BETWEEN 0 AND 1").selectExpr(
        "instrument AS symbol",
        "model_name",
        "forecast_date AS date",
        "up_probability AS probability",
    )
    position = threshold_position(F.col("probability"), NEUTRAL_PROBABILITY)
    return score_positions(valid_df, prices_df).withColumns(
        {"position": position, "is_up": up_label()}
    )
