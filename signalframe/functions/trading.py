"""Column expressions for returns, labels, position rules and performance metrics.

Backtests assume no transaction costs, and a short position earns the negated log return.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalframe.functions.numbers import PERFORMANCE_DIGITS

TRADING_DAYS = 252
NEUTRAL_PROBABILITY = 0.5
# Clip probabilities this far from 0 and 1 to keep cross-entropy finite.
PROBABILITY_EPSILON = 1e-7


def log_return(price: Column, prev_price: Column) -> Column:
    """Compute the log return between two consecutive positive prices."""
    return F.log(price / prev_price)


def direction(returns: str = "log_return") -> Column:
    """Return -1, 0 or 1 for a down, flat or up day."""
    return F.signum(returns).cast("int")


def up_label(returns: str = "log_return") -> Column:
    """Return 1 for an up day and 0 for a flat or down day."""
    return F.expr(f"int({returns} > 0)")


def threshold_position(score: Column, threshold: float = 0.0) -> Column:
    """Return 1 (long) if the score is strictly above the threshold, else -1 (short). Null if the score is null."""
    return F.when(score > threshold, 1).when(score <= threshold, -1)


def frequency_position(bin_cols: Sequence[str]) -> Column:
    """Apply the fixed pattern rule to binary lags: short if none of the lagged days was down, else long."""
    return F.expr(f"if({' + '.join(bin_cols)} = {len(bin_cols)}, -1, 1)")


def outperformance(strategy: str = "strategy", market: str = "market") -> Column:
    """Compute a strategy's excess performance over buy-and-hold, rounded so that equal results tie."""
    return F.expr(f"round({strategy} - {market}, {PERFORMANCE_DIGITS})")


def gross_performance(returns: Column | str) -> Column:
    """Aggregate log returns into a cumulative growth factor, where 1 is break-even."""
    return F.exp(F.sum(returns))


def annualized_volatility(returns: Column | str, periods: int = TRADING_DAYS) -> Column:
    """Aggregate returns into their sample standard deviation, annualized at ``periods`` rows per year."""
    return F.stddev_samp(returns) * math.sqrt(periods)


def log_loss(
    probability: str = "probability", is_up: str = "is_up", where: str = "true"
) -> Column:
    """Compute the mean binary cross-entropy of up-day probabilities over the rows matching ``where``."""
    clipped = f"least(greatest({probability}, {PROBABILITY_EPSILON}), 1 - {PROBABILITY_EPSILON})"
    return F.expr(
        f"avg(-ln(if({is_up} = 1, {clipped}, 1 - {clipped}))) FILTER (WHERE {where})"
    )


def accuracy(
    probability: str = "probability", is_up: str = "is_up", where: str = "true"
) -> Column:
    """Compute accuracy over the rows matching ``where``, predicting an up day when the probability exceeds 0.5."""
    return F.expr(
        f"avg(int(({probability} > {NEUTRAL_PROBABILITY}) = ({is_up} = 1))) FILTER (WHERE {where})"
    )
