"""DuckDB SQL query for the naive Bayes screen."""

from signalframe.plans.classifiers_sql import HOLDOUT_NAIVE_BAYES
from signalframe.plans.series_sql import IN_TEN_YEAR_RANGE, IS_LISTED, feed_prices_ctes

NAIVE_BAYES_SCREEN = f"""
WITH {feed_prices_ctes(f"{IS_LISTED} AND {IN_TEN_YEAR_RANGE}")}, {HOLDOUT_NAIVE_BAYES},
scores AS (
    SELECT symbol AS stock, count(*) AS n_test, exp(sum(log_return)) AS market,
           exp(sum(position * log_return)) AS gauss_nb,
           if(round(market, 9) > round(gauss_nb, 9), 'returns', 'strat_gauss_nb') AS strat,
           if(strat = 'returns', market, gauss_nb) AS performance
    FROM predicted GROUP BY symbol
)
SELECT *, row_number() OVER (ORDER BY round(performance, 9) DESC, stock) AS place FROM scores
"""
