"""Stateful streaming operators that track each symbol's price series.

A correction or retraction can affect any past date, so the state stores the latest version of every daily bar: 28
bytes each, or at most about 7 kB per symbol per year. State is loaded only for the symbols in a batch. The operators
only emit the relevant prices and leave calculations to Spark expressions.
"""

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signalframe.functions.numbers import is_valid_price
from signalframe.operators.series import HAS_BAR_KEY
from signalframe.streaming.runner import deduplicate_within_chunks

# Latest version of a daily bar. "published" is in epoch microseconds; "price" is NaN if there is no valid close.
BAR_DTYPE = np.dtype(
    [("day", "<i4"), ("published", "<i8"), ("quote_id", "<i8"), ("price", "<f8")]
)
# Size of the state updates a worker may buffer before it must flush them.
MAX_BUFFERED_STATE_BYTES = 8 * 2**20


def track_latest_prices(quotes: DataFrame, window_size: int) -> DataFrame:
    """Emit ``n_prices``, the latest ``date`` and the last ``window_size`` ``prices`` for each series a batch changes.

    Prices are ordered newest first. A series that becomes empty is emitted with an empty array.
    """

    def get_latest_prices(_: np.ndarray, after: np.ndarray) -> dict:
        last_day = after["day"][-1] if len(after) else 0
        return {
            "day": [last_day],
            "n_prices": [len(after)],
            "prices": [after["price"][::-1][:window_size].copy()],
        }

    return _apply_with_series_state(
        quotes,
        get_latest_prices,
        "n_prices bigint, prices array<double>",
        {"n_prices": 0, "prices": np.empty(0)},
    )


def track_revised_windows(
    quotes: DataFrame, window_size: int, since: dt.date
) -> DataFrame:
    """Emit each date on or after ``since`` whose trailing ``window_size`` prices changed in a batch.

    ``price_0`` is that date's price and ``price_k`` is the price at lag k. A date whose price was retracted, or that
    no longer has enough history, is emitted with null prices.
    """
    price_cols = [f"price_{lag}" for lag in range(window_size)]
    first_day = (since - dt.date(1970, 1, 1)).days

    def build_windows(series: np.ndarray, days: np.ndarray) -> np.ndarray:
        prices = np.full((len(days), window_size), np.nan)
        end_idx = np.arange(window_size - 1, len(series))
        prices[days.searchsorted(series["day"][end_idx])] = series["price"][
            end_idx[:, None] - np.arange(window_size)
        ]
        return prices

    def diff_windows(before: np.ndarray, after: np.ndarray) -> dict:
        days = np.union1d(before["day"], after["day"])
        old_windows = build_windows(before, days)
        new_windows = build_windows(after, days)
        is_changed = (np.nan_to_num(old_windows) != np.nan_to_num(new_windows)).any(
            axis=1
        ) & (days >= first_day)
        return {
            "day": days[is_changed],
            **dict(zip(price_cols, new_windows[is_changed].T)),
        }

    return _apply_with_series_state(
        quotes,
        diff_windows,
        ", ".join(f"{name} double" for name in price_cols),
        dict.fromkeys(price_cols, 0.0),
    )


def _apply_with_series_state(
    quotes: DataFrame,
    build_output: Callable[[np.ndarray, np.ndarray], dict],
    fields_ddl: str,
    padding_values: dict,
) -> DataFrame:
    """Upsert quotes into per-symbol state and emit ``build_output(before, after)`` for each changed series.

    A worker flushes state updates only with a full Arrow batch of output, but an entire history may yield one row or
    none. Once enough state is buffered, rows of ``padding_values`` are emitted to force a flush, then filtered out.
    """
    arrow_batch_size = max(
        int(
            quotes.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ),
        0,
    )
    buffered_bytes = 0

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        nonlocal buffered_bytes
        bars = np.frombuffer(state.get[0] if state.exists else b"", BAR_DTYPE)
        before = bars[~np.isnan(bars["price"])]
        for chunk in chunks:
            bars = _upsert_bars(
                bars,
                np.rec.fromarrays(
                    [chunk[name].to_numpy() for name in BAR_DTYPE.names],
                    dtype=BAR_DTYPE,
                ),
            )
        state.update((bars.tobytes(),))
        after = bars[~np.isnan(bars["price"])]
        if not np.array_equal(before[["day", "price"]], after[["day", "price"]]):
            yield pd.DataFrame({"symbol": key[0], **build_output(before, after)})
        buffered_bytes += bars.nbytes
        if buffered_bytes >= MAX_BUFFERED_STATE_BYTES:
            buffered_bytes = 0
            yield pd.DataFrame([{"symbol": None, "day": 0, **padding_values}]).take(
                np.zeros(arrow_batch_size + 1, int)
            )

    versions = quotes.where(HAS_BAR_KEY).select(
        "symbol",
        F.unix_date("quote_date").alias("day"),
        F.expr(
            "bigint(CAST(published_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18,6)) * 1000000) AS published"
        ),
        "quote_id",
        F.when(is_valid_price("close_price"), F.col("close_price")).alias("price"),
    )
    by_symbol = deduplicate_within_chunks(
        versions, ["symbol", "day"], ["published", "quote_id"]
    ).groupBy("symbol")
    changes = by_symbol.applyInPandasWithState(
        update_state,
        f"symbol string, day int, {fields_ddl}",
        "bars binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return (
        changes.where("symbol IS NOT NULL")
        .withColumn("date", F.date_from_unix_date("day"))
        .drop("day")
    )


def _upsert_bars(bars: np.ndarray, updates: np.ndarray) -> np.ndarray:
    """Merge ``updates`` with ``bars`` and return the latest version for each day, sorted by date."""
    versions = np.concatenate([bars, updates])
    versions = versions[
        np.lexsort([versions["quote_id"], versions["published"], versions["day"]])
    ]
    return versions[np.append(np.diff(versions["day"]) != 0, True)]
