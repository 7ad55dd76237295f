"""Per-series pandas features used as input to the brute-force reference checks."""

import duckdb
import numpy as np
import pandas as pd

from signalframe.plans.feed_sql import CLEAN_CLOSES


def query_series_by_key(
    duck: duckdb.DuckDBPyConnection, sql: str, keys: str | list[str] = "instrument"
) -> dict:
    """Return a date-indexed series of positive, finite prices per key. ``sql`` must select ``price_date`` and ``price``."""
    prices = duck.sql(
        f"FROM ({sql}) WHERE price > 0 AND isfinite(price) ORDER BY price_date"
    ).df()
    return {
        key: group.set_index("price_date").price for key, group in prices.groupby(keys)
    }


def query_feed_series(duck: duckdb.DuckDBPyConnection, sql: str = CLEAN_CLOSES) -> dict:
    return query_series_by_key(
        duck,
        f"SELECT symbol, quote_date AS price_date, close_price AS price FROM ({sql})",
        "symbol",
    )


def build_lag_features(prices: pd.Series, lags: int = 5) -> pd.DataFrame:
    returns = np.log(prices.to_numpy()[1:] / prices.to_numpy()[:-1])
    lag_matrix = returns[np.arange(lags, len(returns))[:, None] - np.arange(lags + 1)]
    features = pd.DataFrame(
        lag_matrix,
        prices.index[lags + 1 :],
        ["log_return", *(f"lag_{k + 1}" for k in range(lags))],
    )
    return features.assign(
        direction=(features.log_return > 0).astype(int) - (features.log_return < 0)
    )


def with_binary_bins(features: pd.DataFrame) -> pd.DataFrame:
    return _with_bins(features, (features.filter(like="lag_") >= 0).astype(int))


def with_four_level_bins(
    features: pd.DataFrame, fit_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Bin each lag into four levels. Return no rows if the bin edges are fitted on fewer than two rows."""
    sample = (features if fit_on is None else fit_on).log_return
    lags = features.filter(like="lag_").round(12)
    levels = sum(
        (lags >= np.round(sample.mean() + k * sample.std(), 12)).astype(int)
        for k in (-1, 0, 1)
    )
    return _with_bins(features, levels)[: None if len(sample) > 1 else 0]


def _with_bins(features: pd.DataFrame, bins: pd.DataFrame) -> pd.DataFrame:
    return features.join(bins.rename(columns=lambda name: name.replace("lag", "bin")))
