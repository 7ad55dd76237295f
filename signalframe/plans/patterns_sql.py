"""DuckDB SQL queries for pattern frequencies and pattern rule backtests."""

from signalframe.plans.series_sql import (
    ALIGNED_PRICES,
    FEED_PRICES,
    GROWTH_AGGREGATES,
    TWO_LAG_DAYS,
)

PATTERN_FREQUENCIES = f"""
WITH {ALIGNED_PRICES}, {TWO_LAG_DAYS},
counts AS (
    SELECT symbol AS instrument, (lag_1 >= 0)::INTEGER AS bin_1, (lag_2 >= 0)::INTEGER AS bin_2,
           count(*) FILTER (direction = -1) AS n_down, count(*) FILTER (direction = 0) AS n_flat,
           count(*) FILTER (direction = 1) AS n_up
    FROM days GROUP BY ALL
)
SELECT *, n_down >= greatest(n_flat, n_up) AS down_is_max, n_flat >= greatest(n_down, n_up) AS flat_is_max,
       n_up >= greatest(n_down, n_flat) AS up_is_max
FROM counts
"""

FREQUENCY_BACKTEST = f"""
WITH {ALIGNED_PRICES}, {TWO_LAG_DAYS}
SELECT symbol AS instrument, count(*) AS n_days, count(*) FILTER (position = direction) AS n_hits,
       count(*) FILTER (position <> direction) AS n_misses, {GROWTH_AGGREGATES}
FROM (SELECT *, if(lag_1 >= 0 AND lag_2 >= 0, -1, 1) AS position FROM days) GROUP BY symbol
"""

LEARNED_FREQUENCY_BACKTEST = f"""
WITH {FEED_PRICES}, {TWO_LAG_DAYS},
halves AS (
    SELECT *, [lag_1 >= 0, lag_2 >= 0] AS signs, count(*) OVER (PARTITION BY symbol) AS n,
           row_no - 3 <= n // 2 AS is_train
    FROM days
),
rules AS (
    SELECT symbol, signs, direction AS learned FROM halves WHERE is_train GROUP BY symbol, signs, direction
    QUALIFY row_number() OVER (PARTITION BY symbol, signs ORDER BY count(*) DESC, direction DESC) = 1
)
SELECT symbol, count(*) AS n_test, count(*) FILTER (position = direction) AS n_hits, {GROWTH_AGGREGATES}
FROM (SELECT *, coalesce(learned, 1) AS position FROM halves LEFT JOIN rules USING (symbol, signs))
WHERE NOT is_train AND n >= 2 GROUP BY symbol
"""
