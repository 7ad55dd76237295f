"""Tests for file format round trips and recovery from interrupted writes. All corrupt files are synthetic."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from signalframe.session import default_options
from signalframe.sources import folders
from signalframe.sources.csv_files import CsvArchive, CsvFolder, get_cached_source
from signalframe.sources.folders import VersionedFolder, publish_table
from signalframe.sources.histories import read_symbol_list, write_symbol_list
from signalframe.sources.keyed_table import MONTH_PARTITION_EXPR, KeyedTable
from signalframe.sources.quote_files import IS_BAR, read_quote_lines
from signalframe.sources.tables import read_table
from signalframe.sources.wide_csv import read_matrix, read_sheets, write_matrix
from tests.awkward_data import EDGE_CASE_SYMBOLS
from tests.builders import (
    read_csv_rows,
    day,
    with_failing_column,
    prices,
    snapshot_mtimes,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_tuples


def test_split_file_reads_match_whole_file_reads(spark, awkward_dir, tmp_path):
    readers = {
        "quote_files": (64, lambda source: read_quote_lines(source).filter(IS_BAR)),
        "price_sheets": (900, read_sheets),
    }
    for table_name, (block_bytes, read) in readers.items():
        archive = CsvArchive(read_table(spark, awkward_dir, table_name))
        folder = CsvFolder(
            spark,
            archive.unpack(str(tmp_path / table_name)).path,
            block_bytes=block_bytes,
        )
        assert_same_rows(read(folder), read(archive))
        assert collect_sorted_tuples(folder.names()) == collect_sorted_tuples(
            archive.names()
        )


@pytest.mark.parametrize("block_bytes", [1, 13, 2**22])
def test_line_endings_parse_consistently_across_block_sizes(
    spark, tmp_path, block_bytes
):
    (tmp_path / "A_data.csv").write_bytes(
        b"Date,Close\r\n2024-01-01,5\r\n\n2024-01-02,6\r\r\n2024-01-03,7\r"
    )
    lines_df = read_quote_lines(
        CsvFolder(spark, str(tmp_path), block_bytes=block_bytes)
    )
    expected = [
        (1, None, None),
        (2, day(1), 5.0),
        (3, None, None),
        (4, day(2), None),
        (5, day(3), None),
    ]
    assert (
        collect_sorted_tuples(lines_df, "line_no", "quote_date", "close_price")
        == expected
    )


def test_csv_folder_preserves_exact_file_names(spark, tmp_path):
    symbols = sorted([".SPX", "", "A%41", "B", "É" * 45, "X:Y"])
    for symbol in symbols:
        (tmp_path / f"{symbol}_data.csv").write_text("Date,Close\n2024-01-01,2")
    folder = CsvFolder(spark, str(tmp_path))
    assert {row.file_name for row in folder.names().collect()} == {
        f"{symbol}_data.csv" for symbol in symbols
    }
    assert collect_sorted_tuples(
        read_quote_lines(folder).filter(IS_BAR), "symbol", "close_price"
    ) == [(name, 2.0) for name in symbols]


def test_unpack_renames_only_invalid_file_names(spark, tmp_path):
    valid_files = {
        "BRK.B_data.csv": "é\r\n",
        "none.csv": None,
        "É" * 45 + "_data.csv": "a",
        ".hidden%41": "b",
    }
    invalid_files = {
        "../escape": "x",
        "É" * 400: "y",
        "": "z",
        "..": "",
        "0" * 64 + ".renamed": "w",
    }
    archive = CsvArchive(
        table(spark, "quote_files", list((valid_files | invalid_files).items()))
    )
    folder = archive.unpack(str(tmp_path / "with space"))
    written_files = {
        file.name: file.read_bytes()
        for file in Path(folder.path).iterdir()
        if file.is_file()
    }
    assert {name: written_files.pop(name) for name in valid_files} == {
        name: (text or "").encode() for name, text in valid_files.items()
    }
    assert len(written_files) == len(invalid_files) and [
        path.name for path in tmp_path.iterdir()
    ] == ["with space"]
    assert collect_sorted_tuples(folder.names()) == collect_sorted_tuples(
        archive.names()
    )
    assert collect_sorted_tuples(folder.lines(F.size)) == collect_sorted_tuples(
        archive.lines(F.size)
    )


def test_cache_is_populated_once_and_ignores_partial_writes(spark, tmp_path):
    files_df = table(spark, "price_sheets", [("a.csv", "Date,A\n2024-01-01,1")])
    with pytest.raises(Exception, match="stopped"):
        get_cached_source(
            spark,
            str(tmp_path),
            lambda: CsvArchive(with_failing_column(files_df, "csv_text")),
        )
    (tmp_path / "v000001" / "partial.csv").write_text("Date,B\n2024-01-01,2")
    cached_source = get_cached_source(
        spark, str(tmp_path), lambda: CsvArchive(files_df)
    )
    assert (
        get_cached_source(
            spark, str(tmp_path), lambda: pytest.fail("The source was read again.")
        )
        == cached_source
    )
    assert collect_sorted_tuples(read_sheets(cached_source)) == [
        ("a.csv", "A", day(1), 1.0)
    ]


def test_small_matrix_is_written_as_single_csv_file(spark, tmp_path):
    prices_df = prices(
        spark,
        **{"A": [1.5, 2], 'Q"U,O': [None, None, 7], "BRK.B": [None, -5, float("nan")]},
    )
    write_matrix(
        prices_df.filter("price IS NOT NULL").repartition(4), str(tmp_path / "m")
    )
    (file,) = tmp_path.rglob("*.csv")
    assert (
        file.read_text()
        == 'Date,A,BRK.B,"Q""U,O"\n2024-01-01,1.5,,\n2024-01-02,2.0,-5.0,\n2024-01-03,,,7.0\n'
    )


def test_wide_matrix_is_written_as_multiple_files_with_one_header(spark, tmp_path):
    many_symbols_df = spark.range(17_000).selectExpr(
        "'S' || id", f"DATE '{day(1)}' + int(id % 30)", "id / 3"
    )
    prices_df = prices(
        spark,
        **{symbol: [1 / 3 + n] * (n + 1) for n, symbol in enumerate(EDGE_CASE_SYMBOLS)},
    ).union(many_symbols_df)
    with default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        write_matrix(prices_df, str(tmp_path / "m"))
    csv_rows = read_csv_rows(tmp_path / "m")
    assert len(list(tmp_path.rglob("*.csv"))) > 1 and {
        len(row) for row in csv_rows
    } == {17_001 + len(EDGE_CASE_SYMBOLS)}
    assert [row[0] for row in csv_rows] == [
        "Date",
        *(str(day(n + 1)) for n in range(30)),
    ]
    assert read_matrix(spark, str(tmp_path / "m")).count() == 30 * (
        17_000 + len(EDGE_CASE_SYMBOLS)
    )
    assert_same_rows(
        read_matrix(spark, str(tmp_path / "m"), gaps=False), prices_df, tolerance=0
    )


def test_symbol_list_round_trips_and_skips_empty_writes(spark, tmp_path):
    symbols_df = table(spark, "universe", [(symbol,) for symbol in EDGE_CASE_SYMBOLS])
    write_symbol_list(symbols_df, str(tmp_path / "some"))
    write_symbol_list(symbols_df.filter("symbol = 'nobody'"), str(tmp_path / "none"))
    assert sum(
        file.read_bytes().count(b"\n") for file in (tmp_path / "some").glob("*.txt")
    ) == len(EDGE_CASE_SYMBOLS)
    assert collect_sorted_tuples(
        read_symbol_list(spark, str(tmp_path / "some"))
    ) == collect_sorted_tuples(symbols_df)
    assert not (tmp_path / "none").exists()
    assert read_symbol_list(spark, str(tmp_path / "none")).collect() == []


def test_failed_publish_keeps_current_version_and_old_versions_are_retained(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    publish_table(spark.range(3), folder.path)
    with pytest.raises(Exception, match="stopped"):
        publish_table(with_failing_column(spark.range(9), "id"), folder.path)
    assert spark.read.parquet(folder.current()).count() == 3
    publish_table(spark.range(5), folder.path)
    assert spark.read.parquet(*folder.live()).count() == 5
    superseded_paths = [Path(path) for path in folder.superseded()]
    assert [path.name for path in superseded_paths if path.exists()] == [
        "v000001",
        "v000002",
    ]


def test_keyed_table_matches_dict_across_upserts_deletes_and_compactions(
    spark, tmp_path
):
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), "k int, v string", ["k"], max_parts=3),
        {},
    )
    assert keyed_table.read().collect() == []
    for batch in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {2: None, 3: "c"},
        {2: "back", 1: None},
        {1: "z", 9: None},
        {},
    ]:
        keyed_table.upsert(
            spark.createDataFrame(batch.items(), keyed_table.schema),
            delete_where="v IS NULL",
        )
        expected = {key: value for key, value in {**expected, **batch}.items() if value}
        assert dict(collect_sorted_tuples(keyed_table.read())) == expected
        assert len(VersionedFolder(spark, keyed_table.path).live()) < 3
    assert collect_sorted_tuples(
        keyed_table.read(matching=spark.range(1).selectExpr("3 AS k"))
    ) == [(3, "c")]


def test_small_upserts_do_not_rewrite_base_version(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k bigint, v string", ["k"], max_parts=4
    )
    keyed_table.replace(
        spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v")
    )
    for key, value in [(1, None), (2, "a"), (2, "b"), (3, None), (3, "c"), (2, "d")]:
        keyed_table.upsert(
            spark.createDataFrame([(key, value)], keyed_table.schema).coalesce(1),
            delete_where="v IS NULL",
        )
    live_paths = VersionedFolder(spark, keyed_table.path).live()
    assert live_paths[0].endswith("v000001") and len(live_paths) < 4
    assert collect_sorted_tuples(keyed_table.read().filter("k BETWEEN 1 AND 3")) == [
        (2, "d"),
        (3, "c"),
    ]
    assert keyed_table.read().count() == 19_999


def test_keyed_table_can_deduplicate_by_column_instead_of_write_order(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "k int, v int",
        ["k"],
        order=["v"],
        pick=F.min_by,
        max_parts=2,
    )
    for value in (5, 2, 8):
        keyed_table.upsert(spark.range(1).selectExpr("1 AS k", f"{value} AS v"))
    assert collect_sorted_tuples(keyed_table.read()) == [(1, 2)]


def test_only_upserted_partitions_are_scanned_for_merge_and_shuffled_for_deduplication(
    spark, tmp_path, capsys
):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "quote_date date, v int",
        ["quote_date"],
        section=MONTH_PARTITION_EXPR,
    )
    keyed_table.replace(
        spark.range(90).selectExpr(f"DATE '{day(1)}' + int(id) AS quote_date", "0 AS v")
    )
    correction_df = spark.createDataFrame([(day(40), 1)], keyed_table.schema)
    keyed_table.upsert(correction_df)
    matched_df = keyed_table.read(matching=correction_df.select("quote_date"))
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "section=202402"
    }
    with default_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        keyed_table.read().explain()
    unshuffled_plan, shuffled_plan = capsys.readouterr().out.split("Exchange")
    partition_filters = [
        re.findall(r"PartitionFilters: .*?(2024[\d,]*)\)", plan)
        for plan in (unshuffled_plan, shuffled_plan)
    ]
    assert partition_filters == [["202401,202403"], ["202402", "202402"]]
    assert collect_sorted_tuples(
        keyed_table.read().selectExpr("count(*) AS n", "sum(v) AS total")
    ) == [(90, 1)]


def test_upsert_avoids_full_manifest_scan_and_skips_empty_batches(
    spark, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(spark, str(tmp_path), "k int", ["k"])
    single_row_df = spark.range(1).selectExpr("1 AS k")
    keyed_table.upsert(single_row_df)
    mtimes_before = snapshot_mtimes(tmp_path)
    keyed_table.upsert(single_row_df.filter("k = 0"))
    assert snapshot_mtimes(tmp_path) == mtimes_before
    for manifest_no in range(2, 10_001):
        (tmp_path / "_manifests" / f"{manifest_no:06d}").write_text(
            json.dumps({"v000001": [0]})
        )
    accessed_paths = []
    original_locate = folders._locate
    monkeypatch.setattr(
        folders,
        "_locate",
        lambda spark, path: accessed_paths.append(path) or original_locate(spark, path),
    )
    keyed_table.upsert(single_row_df.selectExpr("2 AS k"))
    assert len(accessed_paths) < 70 and keyed_table.path not in accessed_paths
    assert collect_sorted_tuples(keyed_table.read()) == [(1,), (2,)]
