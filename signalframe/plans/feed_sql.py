"""DuckDB reference queries for cleaning and profiling, plus exact baselines for the approximate aggregates."""

from signalframe.plans.series_sql import ALIGNED_PRICES, FEED_PRICES, RETURNS

CLEAN_CLOSES = f"""
WITH {FEED_PRICES}
SELECT symbol, quote_date, close_price, quote_id FROM bars WHERE close_price > 0 AND isfinite(close_price)
"""

PROFILE_QUOTES = """
SELECT symbol, count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes, count(DISTINCT quote_date) AS n_dates,
       min(quote_date) AS first_date, max(quote_date) AS last_date,
       count(DISTINCT quote_date) FILTER (versions > 1) AS n_revised_dates,
       count(*) FILTER (quote_date IS NULL) AS n_null_date,
       count(*) FILTER (close_price > 0 AND isfinite(close_price)) AS n_valid_close,
       count(*) FILTER (close_price IS NULL OR isnan(close_price)) AS n_missing_close,
       count(*) FILTER (close_price <= 0 OR isinf(close_price)) AS n_bad_close
FROM (SELECT *, count(DISTINCT quote_id) OVER (PARTITION BY symbol, quote_date) AS versions FROM quotes)
GROUP BY symbol
"""

PROFILE_INSTRUMENTS = """
SELECT instrument, count(*) AS n_dates, count(*) FILTER (price > 0 AND isfinite(price)) AS n_prices,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM (SELECT DISTINCT * FROM eod_prices) GROUP BY instrument
"""

COMPLETE_DATES = f"WITH {ALIGNED_PRICES} SELECT sheet, symbol AS instrument, date AS price_date, price FROM prices"

SERIES_ENDS = f"""
WITH {FEED_PRICES}, {RETURNS},
sides AS (
    SELECT *, 'head' AS side, row_no AS place FROM returns
    UNION ALL SELECT *, 'tail', row_number() OVER (PARTITION BY symbol ORDER BY date DESC) FROM returns
)
SELECT symbol, side, place::INTEGER AS place, date AS quote_date, price AS close_price,
       round_even(log_return, 4) + 0 AS log_return
FROM sides WHERE place <= 5
"""

EXACT_FEED_COVERAGE = """
SELECT coalesce(month, 'all') AS period_name, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT (symbol, quote_date)) AS n_bars
FROM (SELECT *, strftime(quote_date, '%Y-%m') AS month FROM quotes WHERE symbol IS NOT NULL AND quote_date IS NOT NULL)
GROUP BY ROLLUP (month)
"""

SORTED_RETURNS_PER_YEAR = f"""
WITH {FEED_PRICES}, {RETURNS}
SELECT year(date) AS quote_year, list(log_return ORDER BY log_return) AS ranked
FROM returns WHERE row_no > 1 GROUP BY ALL
"""
