"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from signalframe.plans.files_sql import DEDUPLICATED_CLOSES
from signalframe.plans.series_sql import (
    BAR_VALUE_COLUMNS,
    BINNED,
    CROSSOVER,
    BIN_EDGES,
    FEED_PRICES,
    FIVE_LAG_DAYS,
    IS_LISTED,
    NAIVE_BAYES,
    SCORED_SIGNALS,
    feed_prices_ctes,
)

_PRICES_BEFORE_GO_LIVE = feed_prices_ctes(
    "quote_date < '2023-01-01' AND published_at < '2023-01-01'"
)

STREAM_PRICE_STORE = f"WITH {feed_prices_ctes(IS_LISTED)} SELECT symbol, quote_date, quote_id, {BAR_VALUE_COLUMNS} FROM bars"

STREAM_QUOTE_FILES = f"WITH {DEDUPLICATED_CLOSES} FROM closes"

STREAM_FEED_PROFILE = """
SELECT published_at::DATE AS publish_date, count(*) AS n_quotes, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (quote_date < published_at::DATE) AS n_late,
       count(*) FILTER (symbol IS NULL OR quote_date IS NULL) AS n_no_key,
       count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price) OR close_price <= 0) AS n_bad_close
FROM (SELECT DISTINCT * FROM quotes) GROUP BY publish_date
"""

STREAM_SMA_SIGNALS = f"""
WITH {FEED_PRICES}, {CROSSOVER}
SELECT symbol, row_no AS n_prices, date AS last_date, price AS close_price, sma_fast, sma_slow, position
FROM crossover QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol)
"""

STREAM_MODEL_SCORING = f"""
WITH edges AS (WITH {_PRICES_BEFORE_GO_LIVE}, {FIVE_LAG_DAYS}, {BIN_EDGES} FROM edges),
training AS (WITH {_PRICES_BEFORE_GO_LIVE}, {FIVE_LAG_DAYS}, {BINNED} FROM binned),
testing AS (WITH {FEED_PRICES}, {FIVE_LAG_DAYS}, {BINNED} FROM binned WHERE date >= '2023-01-01'),
{NAIVE_BAYES}
SELECT symbol, date AS quote_date, position, position * log_return + 0 AS strategy_return FROM predicted
"""

STREAM_STRATEGY_PERFORMANCE = f"""
WITH {SCORED_SIGNALS}
SELECT strategy, date_trunc('month', signal_date)::DATE AS month_start, count(*) AS n_signals,
       count(*) FILTER (stance = direction) AS n_hits, exp(avg(stance * log_return)) AS daily_growth
FROM scored GROUP BY ALL
"""
