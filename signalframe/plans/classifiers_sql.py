"""DuckDB reference queries for the naive Bayes positions."""

from signalframe.plans.series_sql import (
    BINNED,
    BIN_EDGES,
    FEED_PRICES,
    FIVE_LAG_DAYS,
    NAIVE_BAYES,
    random_split_cte,
)

# CTEs that derive ``predicted`` from ``prices`` using a random train/test split.
HOLDOUT_NAIVE_BAYES = f"""{FIVE_LAG_DAYS}, {BIN_EDGES}, {BINNED}, {random_split_cte("binned")},
training AS (FROM halves WHERE is_train), testing AS (FROM halves WHERE NOT is_train), {NAIVE_BAYES}"""

GAUSSIAN_NB_POSITIONS = f"""
WITH {FEED_PRICES}, {HOLDOUT_NAIVE_BAYES}
SELECT symbol, date AS quote_date, direction, position FROM predicted
"""
