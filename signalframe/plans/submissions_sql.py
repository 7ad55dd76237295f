"""DuckDB SQL queries that evaluate submitted strategies and forecasts."""

from signalframe.plans.series_sql import (
    GROWTH_AGGREGATES,
    INSTRUMENT_PRICES,
    RETURNS,
    SCORED_SIGNALS,
)

_SCORED_FORECASTS = f"""{INSTRUMENT_PRICES}, {RETURNS},
scored AS (
    SELECT instrument, model_name, log_return, if(up_probability > 0.5, 1, -1) AS position,
           least(greatest(up_probability, 1e-7), 1 - 1e-7) AS p
    FROM (SELECT DISTINCT * FROM forecasts WHERE up_probability BETWEEN 0 AND 1 AND NOT isnan(up_probability))
    JOIN returns ON symbol = instrument AND date = forecast_date AND log_return IS NOT NULL
)"""

STRATEGY_EQUITY_CURVES = f"""
WITH {SCORED_SIGNALS}
SELECT symbol, strategy, signal_date, stance * log_return + 0 AS strategy_return,
       exp(sum(stance * log_return) OVER curve) AS strategy_equity, exp(sum(log_return) OVER curve) AS market_equity
FROM scored WINDOW curve AS (PARTITION BY symbol, strategy ORDER BY signal_date)
"""

STRATEGY_PERFORMANCE = f"""
WITH {SCORED_SIGNALS}
SELECT symbol, strategy, count(*) AS n_days, exp(sum(stance * log_return)) AS performance,
       stddev_samp(stance * log_return) * sqrt(252) AS volatility, exp(sum(log_return)) AS market,
       stddev_samp(log_return) * sqrt(252) AS market_vol
FROM scored GROUP BY symbol, strategy
"""

POSITION_AND_TRADE_COUNTS = """
SELECT symbol, strategy, count(*) FILTER (stance = 1) AS n_long, count(*) FILTER (stance = 0) AS n_out,
       count(*) FILTER (stance = -1) AS n_short, count(*) FILTER (stance <> held) + 1 AS n_trades
FROM (
    SELECT *, lag(stance) OVER (PARTITION BY symbol, strategy ORDER BY signal_date) AS held
    FROM (SELECT DISTINCT * FROM signals WHERE stance IN (-1, 0, 1))
) GROUP BY symbol, strategy
"""

HIT_COUNTS = f"""
WITH {SCORED_SIGNALS}
SELECT symbol, strategy, count(*) FILTER (stance = direction) AS n_hits,
       count(*) FILTER (stance <> direction) AS n_misses, n_hits / count(*) AS hit_rate
FROM scored GROUP BY symbol, strategy
"""

STRATEGY_LEADERBOARD = f"""
WITH {SCORED_SIGNALS},
entered AS (FROM scored WHERE strategy <> 'returns'),
candidates AS (
    SELECT symbol AS stock, strategy AS strat, exp(sum(stance * log_return)) AS performance FROM entered GROUP BY ALL
    UNION ALL
    SELECT symbol, 'returns', exp(sum(log_return))
    FROM (SELECT DISTINCT symbol, signal_date, log_return FROM entered) GROUP BY symbol
),
winners AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY stock ORDER BY round(performance, 9) DESC, strat = 'returns', strat DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY round(performance, 9) DESC, stock) AS place FROM winners
"""

TOP_STRATEGY_COUNTS = f"""
SELECT strat, count(*) AS n_wins, count(*) FILTER (place <= 50) AS n_top FROM ({STRATEGY_LEADERBOARD}) GROUP BY strat
"""

FORECAST_BACKTEST = f"""
WITH {_SCORED_FORECASTS}
SELECT instrument, model_name, count(*) FILTER (position = 1) AS n_long, count(*) FILTER (position = -1) AS n_short,
       {GROWTH_AGGREGATES}
FROM scored GROUP BY instrument, model_name
"""

CLASSIFIER_METRICS = f"""
WITH {_SCORED_FORECASTS}
SELECT instrument, model_name, count(*) AS n_days, avg(if(log_return > 0, -ln(p), -ln(1 - p))) AS log_loss,
       count(*) FILTER ((position = 1) = (log_return > 0)) / count(*) AS accuracy
FROM scored GROUP BY instrument, model_name
"""
