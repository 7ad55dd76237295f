"""DuckDB reference queries for the feature tables and return statistics."""

from signalframe.plans.series_sql import (
    ALIGNED_PRICES,
    BINNED,
    BIN_EDGES,
    FEED_PRICES,
    FIVE_LAG_DAYS,
    RETURNS,
    expand_lag_template,
    random_split_cte,
)


def _zscores_sql(fit_condition: str) -> str:
    mean, stddev = (
        f"{agg_func}(lag_#) FILTER ({fit_condition}) OVER series"
        for agg_func in ("avg", "stddev_samp")
    )
    return expand_lag_template(
        f"if({stddev} >= 1e-12, round((lag_# - {mean}) / {stddev}, 9) + 0, NULL) AS z_#"
    )


_SPLIT_OUTPUT_SQL = """
SELECT symbol, date AS quote_date, is_train, row_number() OVER (PARTITION BY symbol, is_train ORDER BY date) AS seq_no
FROM halves
"""

LOG_RETURNS = f"""
WITH {FEED_PRICES}, {RETURNS}
SELECT symbol, date AS quote_date, previous_date, price AS close_price, log_return, direction,
       (direction = 1)::INTEGER AS is_up
FROM returns WHERE row_no > 1
"""

RETURN_LAGS = f"""
WITH {FEED_PRICES}, {FIVE_LAG_DAYS}
SELECT symbol, date AS quote_date, log_return, {expand_lag_template("lag_#")}, {expand_lag_template("(lag_# >= 0)::INTEGER AS bin_#")}
FROM days
"""

PRICE_LAGS = f"""
SELECT instrument, price_date, price, {expand_lag_template("lag(price, #) OVER series AS lag_#")}
FROM (SELECT DISTINCT * FROM eod_prices)
WINDOW series AS (PARTITION BY instrument ORDER BY price_date)
QUALIFY count(*) FILTER (price > 0 AND isfinite(price)) OVER (series ROWS 5 PRECEDING) = 6
"""

RETURN_MOMENTS = f"""
WITH {FEED_PRICES}, {FIVE_LAG_DAYS}
SELECT symbol, n_returns, round(m, 12) + 0 AS mean_return, round(s, 12) AS std_return, round(m - s, 12) + 0 AS low_edge,
       round(m + s, 12) + 0 AS high_edge, round(s * sqrt(252), 12) AS annual_vol
FROM (SELECT symbol, count(*) AS n_returns, avg(log_return) AS m, stddev_samp(log_return) AS s FROM days GROUP BY ALL)
"""

RETURN_HISTOGRAM = f"""
WITH {FEED_PRICES}, {RETURNS},
ranges AS (
    SELECT symbol, if(min(log_return) = max(log_return), 0.5, 0) AS margin, min(log_return) - margin AS low,
           max(log_return) + margin AS high
    FROM returns WHERE row_no > 1 GROUP BY symbol
),
bins AS (
    SELECT symbol, bin_no::INTEGER AS bin_no, round(low + (high - low) * (bin_no - 1) / 35, 12) + 0 AS low_edge,
           round(low + (high - low) * bin_no / 35, 12) + 0 AS high_edge
    FROM (SELECT *, unnest(range(1, 36)) AS bin_no FROM ranges)
)
SELECT bins.*, count(log_return) AS n_returns
FROM bins LEFT JOIN returns r
  ON r.symbol = bins.symbol AND round(log_return, 12) >= low_edge AND (round(log_return, 12) < high_edge OR bin_no = 35)
GROUP BY ALL
"""

MOMENT_BINS = f"""
WITH {FEED_PRICES}, {FIVE_LAG_DAYS}, {BIN_EDGES}, {BINNED}
SELECT symbol, date AS quote_date, log_return, direction, {expand_lag_template("bin_#")} FROM binned
"""

ZSCORE_LAGS = f"""
WITH {ALIGNED_PRICES}, {FIVE_LAG_DAYS}
SELECT symbol AS instrument, date AS price_date, log_return, {_zscores_sql("true")}
FROM days WINDOW series AS (PARTITION BY symbol)
"""

ZSCORE_BY_TRAIN = f"""
WITH {ALIGNED_PRICES}, {FIVE_LAG_DAYS}, {random_split_cte("days")}
SELECT symbol AS instrument, date AS price_date, is_train, log_return, {_zscores_sql("is_train")}
FROM halves WINDOW series AS (PARTITION BY symbol)
"""

RANDOM_SPLIT = f"WITH {FEED_PRICES}, {FIVE_LAG_DAYS}, {random_split_cte('days')} {_SPLIT_OUTPUT_SQL}"

SEQUENTIAL_HALVES = f"""
WITH {FEED_PRICES}, {FIVE_LAG_DAYS},
halves AS (SELECT *, row_no - 6 <= count(*) OVER (PARTITION BY symbol) // 2 AS is_train FROM days)
{_SPLIT_OUTPUT_SQL}
"""
