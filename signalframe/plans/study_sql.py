"""DuckDB SQL query comparing the rule-based and regression backtests."""

from signalframe.plans.crossover_sql import SMA_BACKTEST
from signalframe.plans.patterns_sql import FREQUENCY_BACKTEST
from signalframe.plans.regression_sql import OLS_BACKTEST

COMPARE_STRATEGIES = f"""
WITH results AS (
    SELECT 'sma' AS strat, instrument, market, strategy FROM ({SMA_BACKTEST})
    UNION ALL SELECT 'ols_' || target, instrument, market, strategy FROM ({OLS_BACKTEST})
    UNION ALL SELECT 'frequency', instrument, market, strategy FROM ({FREQUENCY_BACKTEST})
)
SELECT strat, count(*) AS n_instruments, count(*) FILTER (round(strategy - market, 9) > 0) AS n_beat_market,
       count(*) FILTER (round(strategy, 9) > 1) AS n_profitable, geomean(market) AS mean_market,
       geomean(strategy) AS mean_strategy,
       first(instrument ORDER BY round(strategy - market, 9) DESC, instrument) AS best_instrument
FROM results GROUP BY strat
"""
