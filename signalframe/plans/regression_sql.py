"""DuckDB SQL queries for the two-lag OLS regressions, solved using Cramer's rule."""

from signalframe.plans.series_sql import (
    ALIGNED_PRICES,
    FEED_PRICES,
    GROWTH_AGGREGATES,
    TWO_LAG_DAYS,
)


def _ols_fit_ctes(group_key: str, max_squared_correlation: str) -> str:
    """Build CTEs ending in ``fits``, which regresses ``y`` on both lags in ``samples`` per symbol and ``group_key``."""
    return f"""
moments AS (
    SELECT symbol, {group_key}, count(*) AS n_rows, avg(y) AS mean_y, avg(lag_1) AS mean_1, avg(lag_2) AS mean_2,
           var_pop(lag_1) AS v1, var_pop(lag_2) AS v2, covar_pop(lag_1, lag_2) AS c,
           covar_pop(lag_1, y) AS c1, covar_pop(lag_2, y) AS c2, sqrt(v1) >= 1e-12 AS use_1,
           sqrt(v2) >= 1e-12 AND NOT (use_1 AND c * c > ({max_squared_correlation}) * v1 * v2) AS use_2
    FROM samples GROUP BY symbol, {group_key}
),
fits AS (
    SELECT symbol, {group_key}, n_rows,
           if(use_1, if(use_2, (c1 * v2 - c2 * c) / (v1 * v2 - c * c), c1 / v1), 0) AS coef_1,
           if(use_2, if(use_1, (c2 * v1 - c1 * c) / (v1 * v2 - c * c), c2 / v2), 0) AS coef_2,
           mean_y - coef_1 * mean_1 - coef_2 * mean_2 AS intercept
    FROM moments
)"""


_BOTH_TARGETS = """
samples AS (
    SELECT *, 'returns' AS target, log_return AS y FROM days UNION ALL SELECT *, 'direction', direction FROM days
)"""

OLS_BACKTEST = f"""
WITH {ALIGNED_PRICES}, {TWO_LAG_DAYS}, {_BOTH_TARGETS}, {_ols_fit_ctes("target", "1 - 1e-13")},
traded AS (
    SELECT *, if(round(intercept + coef_1 * lag_1 + coef_2 * lag_2, 10) > 0, 1, -1) AS position
    FROM days JOIN fits USING (symbol)
)
SELECT symbol AS instrument, target, count(*) AS n_days, count(*) FILTER (position = 1) AS n_long,
       count(*) FILTER (position = -1) AS n_short, count(*) FILTER (position <> held) + 1 AS n_trades,
       count(*) FILTER (position = direction) AS n_hits, {GROWTH_AGGREGATES}
FROM (SELECT *, lag(position) OVER (PARTITION BY symbol, target ORDER BY date) AS held FROM traded)
GROUP BY symbol, target
"""

OLS_COEFFICIENTS = f"""
WITH {FEED_PRICES}, {TWO_LAG_DAYS}, {_BOTH_TARGETS}, {_ols_fit_ctes("target", "0.999999")}
SELECT symbol, target, n_rows, round(intercept, 10) + 0 AS intercept, round(coef_1, 10) + 0 AS coef_1,
       round(coef_2, 10) + 0 AS coef_2
FROM fits
"""

WALK_FORWARD_OLS = f"""
WITH {FEED_PRICES}, {TWO_LAG_DAYS},
years AS (SELECT *, year(date)::INTEGER AS test_year FROM days),
samples AS (
    SELECT *, direction AS y FROM days JOIN (SELECT DISTINCT symbol, test_year FROM years) USING (symbol)
    WHERE year(date) < test_year
), {_ols_fit_ctes("test_year", "0.999999")}
SELECT symbol, test_year, n_rows AS n_train, count(*) AS n_test, count(*) FILTER (position = direction) AS n_hits,
       {GROWTH_AGGREGATES}
FROM (
    SELECT *, if(round(intercept + coef_1 * lag_1 + coef_2 * lag_2, 8) > 0, 1, -1) AS position
    FROM years JOIN fits USING (symbol, test_year) WHERE n_rows >= 3
) GROUP BY symbol, test_year, n_rows
"""
