"""Tests that histories of any length are parsed with a small input buffer. The edge-case symbols are synthetic."""

from pyspark.sql import DataFrameReader

from signalframe.operators.series import latest_bars
from signalframe.sources.histories import read_histories, write_by_symbol
from tests.builders import quote, table


def test_files_and_fields_larger_than_input_buffer_round_trip(
    spark, tmp_path, monkeypatch
):
    days_by_symbol = {' say "hi",\ntwice ': 3_000, "LONG " * 20_000: 2}
    quotes = [
        quote(n, symbol, n, n / 7)
        for symbol, n_days in days_by_symbol.items()
        for n in range(1, n_days + 1)
    ]
    bars = latest_bars(table(spark, "quotes", quotes))
    path = str(tmp_path / "histories")
    write_by_symbol(bars, path)
    captured_options = {}
    original_options = DataFrameReader.options
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **kwargs: captured_options.update(kwargs)
        or original_options(self, **kwargs),
    )
    assert sorted(
        read_histories(spark, [path]).select(bars.columns).collect()
    ) == sorted(bars.collect())
    assert captured_options["inputBufferSize"] < min(
        file.stat().st_size for file in tmp_path.rglob("*.csv")
    )
