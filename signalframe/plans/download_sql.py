"""DuckDB reference queries for the download plans."""

from signalframe.plans.series_sql import (
    BAR_VALUE_COLUMNS,
    IN_TEN_YEAR_RANGE,
    IS_LISTED,
    feed_prices_ctes,
)

DOWNLOAD_UNIVERSE = f"""
WITH {feed_prices_ctes(f"{IS_LISTED} AND {IN_TEN_YEAR_RANGE}")}
SELECT symbol, quote_date, {BAR_VALUE_COLUMNS} FROM bars
"""

FAILED_SYMBOLS = f"""
SELECT symbol FROM universe WHERE symbol IS NOT NULL
EXCEPT SELECT symbol FROM quotes WHERE {IN_TEN_YEAR_RANGE}
"""

RETRY_FAILED_SYMBOLS = f"""
WITH first_run AS (WITH {feed_prices_ctes(f"{IN_TEN_YEAR_RANGE} AND published_at < '2024-03-01'")} FROM bars),
second_run AS (WITH {feed_prices_ctes(IN_TEN_YEAR_RANGE)} FROM bars ANTI JOIN first_run USING (symbol)),
kept AS (SELECT *, 'loaded' AS status FROM first_run UNION ALL SELECT *, 'recovered' FROM second_run)
SELECT symbol, coalesce(status, 'failed') AS status, count(quote_date) AS n_bars, min(quote_date) AS first_date,
       max(quote_date) AS last_date, arg_max_null(close_price, quote_date) AS last_close
FROM (SELECT DISTINCT symbol FROM universe WHERE symbol IS NOT NULL) LEFT JOIN kept USING (symbol)
GROUP BY ALL
"""
