"""Shared fragments for the DuckDB SQL queries.

Each fragment is a list of common table expressions (CTEs). Fragments are chained by CTE name: a source defines
``prices``, ``RETURNS`` derives ``returns`` from it, a lag fragment defines ``days``, and so on.
"""


def expand_lag_template(template: str, separator: str = ", ") -> str:
    """Repeat ``template`` for each of the five lags, replacing ``#`` with the lag number."""
    return separator.join(template.replace("#", str(lag)) for lag in range(1, 6))


def feed_prices_ctes(condition: str = "true") -> str:
    """Build the deduplicated ``bars`` and ``prices`` CTEs from quotes matching ``condition``."""
    return f"""
bars AS (
    SELECT * FROM quotes WHERE symbol IS NOT NULL AND quote_date IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY published_at DESC, quote_id DESC) = 1
),
prices AS (
    SELECT symbol, quote_date AS date, close_price AS price FROM bars WHERE close_price > 0 AND isfinite(close_price)
)"""


def random_split_cte(source: str) -> str:
    """Build the ``halves`` CTE, which adds an ``is_train`` flag to ``source`` using a hash-based 50/50 split per symbol."""
    return f"""
halves AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY md5('100|' || symbol || '|' || date), date)
              <= count(*) OVER (PARTITION BY symbol) // 2 AS is_train
    FROM {source}
)"""


IS_LISTED = "symbol IN (SELECT symbol FROM universe)"
IN_TEN_YEAR_RANGE = "quote_date BETWEEN DATE '2014-02-28' AND DATE '2024-02-29'"
BAR_VALUE_COLUMNS = "high_price, low_price, open_price, close_price, volume, adj_close"
GROWTH_AGGREGATES = (
    "exp(sum(log_return)) AS market, exp(sum(position * log_return)) AS strategy"
)

FEED_PRICES = feed_prices_ctes()

INSTRUMENT_PRICES = """
prices AS (
    SELECT DISTINCT instrument AS symbol, price_date AS date, price FROM eod_prices WHERE price > 0 AND isfinite(price)
)"""

ALIGNED_PRICES = """
prices AS (
    SELECT sheet, instrument AS symbol, price_date AS date, price
    FROM (SELECT DISTINCT * FROM eod_prices WHERE price > 0 AND isfinite(price))
    JOIN (SELECT sheet, count(DISTINCT instrument) AS members FROM eod_prices GROUP BY sheet) USING (sheet)
    QUALIFY count(*) OVER (PARTITION BY sheet, price_date) = members
)"""

RETURNS = f"""
returns AS (
    SELECT *, sign(log_return)::INTEGER AS direction, {expand_lag_template("lag(log_return, #) OVER series AS lag_#")}
    FROM (
        SELECT *, row_number() OVER series AS row_no, lag(date) OVER series AS previous_date,
               ln(price / lag(price) OVER series) AS log_return
        FROM prices WINDOW series AS (PARTITION BY symbol ORDER BY date)
    ) WINDOW series AS (PARTITION BY symbol ORDER BY date)
)"""

TWO_LAG_DAYS = f"{RETURNS}, days AS (SELECT * FROM returns WHERE row_no > 3)"
FIVE_LAG_DAYS = f"{RETURNS}, days AS (SELECT * FROM returns WHERE row_no > 6)"

BIN_EDGES = """
edges AS (
    SELECT symbol, round(avg(log_return) - stddev_samp(log_return), 12) AS low, round(avg(log_return), 12) AS mid,
           round(avg(log_return) + stddev_samp(log_return), 12) AS high
    FROM days GROUP BY symbol HAVING count(*) > 1
)"""

_BIN_TEMPLATE = "(round(lag_#, 12) >= low)::INT + (round(lag_#, 12) >= mid)::INT + (round(lag_#, 12) >= high)::INT AS bin_#"
BINNED = f"binned AS (SELECT days.*, {expand_lag_template(_BIN_TEMPLATE)} FROM days JOIN edges USING (symbol))"

# Requires binned ``training`` and ``testing`` CTEs and defines ``predicted``.
NAIVE_BAYES = f"""
fittable AS (
    SELECT symbol, count(*) AS n, 1e-9 * greatest({expand_lag_template("var_pop(bin_#)")}) AS smoothing
    FROM training GROUP BY symbol HAVING count(DISTINCT direction) > 1 AND count(DISTINCT [{expand_lag_template("bin_#")}]) > 1
),
classes AS (
    SELECT symbol, direction AS class, count(*) / n AS prior,
           {expand_lag_template("avg(bin_#) AS mean_#, var_pop(bin_#) + smoothing AS var_#")}
    FROM training JOIN fittable USING (symbol) GROUP BY symbol, direction, n, smoothing
),
class_scores AS (
    SELECT symbol, date, direction, log_return, class,
           ln(prior) - ({expand_lag_template("ln(2 * pi() * var_#) + (bin_# - mean_#) ** 2 / var_#", " + ")}) / 2 AS score
    FROM testing JOIN classes USING (symbol)
),
predicted AS (
    SELECT symbol, date, direction, log_return, min(class) AS position
    FROM (SELECT *, max(score) OVER (PARTITION BY symbol, date) AS best FROM class_scores)
    WHERE best - score <= 1e-12 * abs(best) GROUP BY ALL
)"""

CROSSOVER = f"""{RETURNS},
averages AS (
    SELECT *, if(row_no >= 42, avg(price) OVER fast, NULL) AS sma_fast,
           if(row_no >= 252, avg(price) OVER slow, NULL) AS sma_slow,
           if(row_no >= 252, if(252 * sum(ticks) OVER fast > 42 * sum(ticks) OVER slow, 1, -1), NULL) AS position
    FROM (SELECT *, round(price * 1e6)::HUGEINT AS ticks FROM returns)
    WINDOW fast AS (PARTITION BY symbol ORDER BY date ROWS 41 PRECEDING),
           slow AS (PARTITION BY symbol ORDER BY date ROWS 251 PRECEDING)
),
crossover AS (SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY date) AS held FROM averages)"""

SCORED_SIGNALS = f"""{FEED_PRICES}, {RETURNS},
scored AS (
    SELECT s.*, log_return, direction
    FROM (SELECT DISTINCT * FROM signals WHERE stance IN (-1, 0, 1)) s
    JOIN returns r ON r.symbol = s.symbol AND r.date = s.signal_date AND log_return IS NOT NULL
)"""
