"""Tests that folder jobs aggregate lines and cells while reading to limit per-task memory usage."""

from pathlib import Path

import pytest

from signalframe.plans import download, files
from signalframe.session import default_options, materialize
from signalframe.sources.csv_files import CsvArchive
from signalframe.sources.folders import VersionedFolder
from tests.builders import read_csv_rows, day, quote, table
from tests.compare import collect_sorted_tuples

# Synthetic data with duplicate lines, intentionally malformed lines and invalid files.
FILES = [
    (
        "A_data.csv",
        "Date,Close\n"
        + "2024-01-01,1\n" * 50
        + "2024-01-01,2\nbroken\nbroken\n\n2024-01-02,\n",
    ),
    ("A_old_data.csv", "Date,Close\n2024-01-01,9\n"),
    ("B_data.csv", "Date,Close"),
    ("C_data.csv", "Day,Close\n2024-01-01,1\n"),
    ("D_data.csv", ""),
    ("E_data.csv", None),
    ("F_data.csv", "\n"),
    ("notes.txt", "Date,Close\n2024-01-01,1\n"),
]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table that a file job materializes."""
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(files, "materialize", materialize_and_count)
    return row_counts


@pytest.mark.parametrize("copies", [1, 2])
def test_validation_materializes_only_counts_and_malformed_lines(
    spark, tmp_path, stored_rows, copies
):
    report = files.run_validation(
        CsvArchive(table(spark, "quote_files", FILES * copies)), str(tmp_path)
    )
    assert collect_sorted_tuples(report)[::copies] == [
        ("A_data.csv", "ok", 54 * copies, 2 * copies, 2, 52 * copies - 2, copies),
        ("A_old_data.csv", "ok", copies, 0, 1, copies - 1, 0),
        ("B_data.csv", "ok", 0, 0, 0, 0, 0),
        ("C_data.csv", "bad_header", *[None] * 5),
        ("D_data.csv", "empty", *[None] * 5),
        ("E_data.csv", "empty", *[None] * 5),
        ("F_data.csv", "bad_header", *[None] * 5),
        ("notes.txt", "ignored", *[None] * 5),
    ]
    quarantine = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path)).current()}/quarantine"
    )
    assert collect_sorted_tuples(quarantine) == [
        ("A_data.csv", line_no, "broken") for line_no in (53, 54) for _ in range(copies)
    ]
    assert stored_rows == [7]


@pytest.mark.parametrize("unpack", [False, True])
def test_matrix_build_materializes_only_deduplicated_closes(
    spark, tmp_path, stored_rows, unpack
):
    source = CsvArchive(table(spark, "quote_files", FILES))
    output_dir = str(tmp_path / "matrix")
    cells = files.run_matrix_build(
        source.unpack(str(tmp_path / "files")) if unpack else source, output_dir
    )
    assert collect_sorted_tuples(cells) == [("A", day(1), 2.0), ("A", day(2), None)]
    skipped = dict(
        read_csv_rows(Path(VersionedFolder(spark, output_dir).current(), "skipped"))
    )
    assert skipped == {
        "file_name": "status",
        "C_data.csv": "bad_header",
        "D_data.csv": "empty",
        "E_data.csv": "empty",
        "F_data.csv": "bad_header",
        "notes.txt": "ignored",
    }
    assert stored_rows == [2]


def test_download_summarizes_matrix_without_sorting_cells_or_shuffling_nulls(
    spark, tmp_path, capsys
):
    rows = [
        ("A", 1, 5.0),
        ("A", 2, -1.0),
        ("A", 3, float("nan")),
        ("", 2, 0.0),
        ("B", 1, None),
        (None, 1, 1.0),
    ]
    quotes = table(
        spark,
        "quotes",
        [quote(n, *row) for n, row in enumerate([*rows, ("C", None, 1.0)])] * 2,
    )
    universe = table(
        spark, "universe", [(symbol,) for symbol in ("", "A", "A", "B", "C", None)]
    )
    with default_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = download.run_folder_download(
            universe, quotes, f"{tmp_path}/files", f"{tmp_path}/matrix", day(9)
        )
        report.explain()
    assert collect_sorted_tuples(report) == [
        ("", "written", "_data.csv", 1, 1, "", 1, day(2), 0.0),
        ("A", "written", "A_data.csv", 3, 2, "A", 2, day(2), -1.0),
        ("B", "written", "B_data.csv", 1, 1, "B", 0, None, None),
        ("C", "no_data", *[None] * 7),
    ]
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan
    assert (
        "try_cast"
        in plan.partition("Generate posexplode")[0]
        .rpartition("Exchange")[2]
        .partition("Filter")[2]
    )
