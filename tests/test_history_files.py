"""Tests for history files that tasks write to a mounted folder. The edge-case symbols are synthetic."""

import math

import pytest

from signalframe.operators.series import latest_bars
from signalframe.sources import histories
from tests.builders import quote, table


def test_mounted_write_creates_one_file_per_symbol_identical_to_spark_output(
    spark, tmp_path, monkeypatch
):
    symbols = [
        "A",
        "",
        " A ",
        'say "hi", twice',
        "TWO\nLINES\n",
        "#1",
        "A/B",
        "back\\slash",
        "é",
    ]
    closes = list(enumerate([1e-7, None, math.nan, -math.inf, 12345678.9], start=1))
    bars = latest_bars(
        table(
            spark,
            "quotes",
            [quote(0, symbol, *close) for symbol in symbols for close in closes[::-1]],
        )
    )

    def write_and_read_files(dir_name, pattern):
        histories.write_by_symbol(bars, str(tmp_path / dir_name))
        return sorted(
            (file.parent.name, file.read_bytes())
            for file in (tmp_path / dir_name).glob(pattern)
        )

    mounted_files = write_and_read_files("a 100% mounted", "*/*")
    with pytest.raises(FileExistsError):
        write_and_read_files("a 100% mounted", "*/*")
    monkeypatch.setattr(histories, "full_uri", lambda spark, path: f"hdfs://{path}")
    assert len(mounted_files) == len(symbols) and mounted_files == write_and_read_files(
        "remote", "*/*.csv"
    )
