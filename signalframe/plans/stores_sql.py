"""DuckDB SQL queries for the price store contents and feature store changes."""

from signalframe.plans.series_sql import (
    FIVE_LAG_DAYS,
    expand_lag_template,
    feed_prices_ctes,
)


def _features_query(condition: str) -> str:
    return f"""
    WITH {feed_prices_ctes(condition)}, {FIVE_LAG_DAYS}
    SELECT symbol, date AS quote_date, log_return, {expand_lag_template("lag_#")} FROM days"""


# Batches cover consecutive periods, so an incoming row is newer than the stored row if and only if its batch number is higher.
UPSERT_PRICE_STORE = """
WITH offers AS (
    SELECT *, least(greatest(year(published_at) - 2021, 0), 3)::INTEGER AS batch,
           list_position([0, 2, 1, 3], batch) AS turn
    FROM quotes WHERE symbol IS NOT NULL AND quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date, batch ORDER BY published_at DESC, quote_id DESC) = 1
),
accepted AS (FROM offers QUALIFY batch = max(batch) OVER (PARTITION BY symbol, quote_date ORDER BY turn))
SELECT symbol, quote_date, arg_max(quote_id, turn) AS quote_id, arg_max_null(close_price, turn) AS close_price,
       arg_min(batch, turn) AS inserted_by, (count(*) - 1)::INTEGER AS n_updates
FROM accepted GROUP BY symbol, quote_date
"""

REFRESH_FEATURE_STORE = f"""
WITH earlier AS ({_features_query("published_at < '2024-01-01'")}), later AS ({_features_query("true")})
SELECT symbol, quote_date,
       CASE WHEN e.log_return IS NULL THEN 'insert' WHEN l.log_return IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       l.log_return, {expand_lag_template("l.lag_#")}
FROM earlier e FULL JOIN later l USING (symbol, quote_date)
WHERE change_type <> 'update'
   OR greatest(abs(l.log_return - e.log_return), {expand_lag_template("abs(l.lag_# - e.lag_#)")}) > 1e-12
"""
