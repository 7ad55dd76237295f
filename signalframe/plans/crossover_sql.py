"""DuckDB reference queries for the moving average crossover studies."""

from signalframe.plans.files_sql import READ_WIDE_PRICES
from signalframe.plans.series_sql import (
    CROSSOVER,
    FEED_PRICES,
    GROWTH_AGGREGATES,
    INSTRUMENT_PRICES,
    RETURNS,
)

_BACKTEST_METRICS = """
count(*) AS n_days, exp(sum(log_return)) AS market, exp(sum(held * log_return)) AS strategy,
stddev_samp(log_return) * sqrt(252) AS market_vol, stddev_samp(held * log_return) * sqrt(252) AS strategy_vol"""

# ``grid_days`` has one row per symbol, scored day and SMA window pair, with the position lagged by one row.
_GRID_DAYS = f"""{RETURNS},
totals AS (
    SELECT symbol, row_no, log_return,
           coalesce(sum(round(price * 1e6)::HUGEINT) OVER (
               PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM returns
),
sums AS (
    SELECT t.symbol, t.row_no, t.log_return, width::INTEGER AS width, t.before - start.before AS ticks
    FROM (SELECT *, unnest(range(20, 61, 4) || range(180, 281, 10)) AS width FROM totals) t
    JOIN totals start ON start.symbol = t.symbol AND start.row_no = t.row_no - width
),
grid_days AS (
    SELECT symbol, row_no, f.log_return, f.width AS fast, s.width AS slow,
           if(f.ticks * s.width > s.ticks * f.width, 1, -1) AS position
    FROM (FROM sums WHERE width <= 60) f JOIN (FROM sums WHERE width >= 180) s USING (symbol, row_no)
)"""

_PAIR_METRICS = f"count(*) AS n_days, {GROWTH_AGGREGATES}, round(strategy - market, 9) + 0 AS outperformance"

SMA_BACKTEST = f"""
WITH {INSTRUMENT_PRICES}, {CROSSOVER}
SELECT symbol AS instrument, {_BACKTEST_METRICS} FROM crossover WHERE row_no > 252 GROUP BY symbol
"""

SMA_EQUITY_CURVE = f"""
WITH {INSTRUMENT_PRICES}, {CROSSOVER}
SELECT symbol AS instrument, date AS price_date, price, sma_fast, sma_slow, position, log_return,
       held * log_return + 0 AS strategy_return,
       exp(sum(log_return) FILTER (row_no > 252) OVER series) AS market_equity,
       exp(sum(held * log_return) OVER series) AS strategy_equity
FROM crossover WINDOW series AS (PARTITION BY symbol ORDER BY date)
"""

SHEET_CROSSOVER_STUDY = f"""
WITH cells AS (SELECT *, [file_name, instrument] AS symbol FROM ({READ_WIDE_PRICES})),
prices AS (SELECT symbol, price_date AS date, price FROM cells WHERE price > 0), {CROSSOVER}
SELECT * EXCLUDE (symbol) REPLACE (coalesce(n_days, 0) AS n_days)
FROM (SELECT symbol, file_name, instrument, count(*) AS n_dates, count(price) AS n_prices FROM cells GROUP BY ALL)
LEFT JOIN (SELECT symbol, {_BACKTEST_METRICS} FROM crossover WHERE row_no > 252 GROUP BY symbol) USING (symbol)
"""

CROSSOVER_TRADES = f"""
WITH {FEED_PRICES}, {CROSSOVER},
ends AS (SELECT symbol, max(row_no) AS last_row, arg_max(price, date) AS last_price FROM crossover GROUP BY symbol)
SELECT symbol, date AS entry_date, position, lead(date) OVER trades AS exit_date,
       coalesce(lead(row_no) OVER trades, last_row) - row_no AS n_days,
       (coalesce(lead(price) OVER trades, last_price) / price) ** position AS growth
FROM crossover JOIN ends USING (symbol) WHERE row_no = 252 OR position <> held
WINDOW trades AS (PARTITION BY symbol ORDER BY date)
"""

SMA_LONG_ONLY_SCREEN = f"""
WITH {FEED_PRICES}, {CROSSOVER},
scores AS (
    SELECT symbol, count(*) AS n_days, count(*) FILTER (position = 1) AS n_invested, {GROWTH_AGGREGATES},
           round(strategy - market, 9) + 0 AS outperformance
    FROM (SELECT symbol, log_return, greatest(held, 0) AS position FROM crossover WHERE row_no > 252) GROUP BY symbol
)
SELECT *, row_number() OVER (ORDER BY outperformance DESC, symbol) AS place FROM scores
"""

SMA_GRID_SEARCH = f"""
WITH {INSTRUMENT_PRICES}, {_GRID_DAYS}
SELECT symbol AS instrument, fast, slow, {_PAIR_METRICS} FROM grid_days GROUP BY symbol, fast, slow
"""

SMA_TOP_PARAMETERS = f"""
SELECT instrument, row_number() OVER (PARTITION BY instrument ORDER BY outperformance DESC, fast, slow)::INT AS place,
       * EXCLUDE (instrument)
FROM ({SMA_GRID_SEARCH}) QUALIFY place <= 7
"""

SMA_GRID_HOLDOUT = f"""
WITH {FEED_PRICES}, {_GRID_DAYS},
halves AS (
    SELECT symbol, fast, slow, row_no - 280 <= n // 2 AS is_train, {_PAIR_METRICS}
    FROM grid_days JOIN (SELECT symbol, count(*) - 280 AS n FROM prices GROUP BY symbol) USING (symbol)
    WHERE row_no > 280 GROUP BY symbol, fast, slow, is_train
),
chosen AS (
    SELECT symbol, fast, slow, outperformance AS train_outperformance FROM halves WHERE is_train
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY outperformance DESC, fast, slow) = 1
)
SELECT chosen.*, n_days AS n_test, market, strategy, outperformance
FROM chosen JOIN halves USING (symbol, fast, slow) WHERE NOT is_train
"""

SORTED_OUTPERFORMANCE_PER_PAIR = f"""
WITH {FEED_PRICES}, {_GRID_DAYS}
SELECT fast, slow, list(outperformance ORDER BY outperformance) AS ranked
FROM (SELECT fast, slow, {_PAIR_METRICS} FROM grid_days GROUP BY symbol, fast, slow) GROUP BY ALL
"""
