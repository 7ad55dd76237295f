"""Tests for batch job outputs, failure recovery and idempotency."""

import datetime as dt
from pathlib import Path

import pytest
from signalframe.operators.periods import published
from signalframe.operators.splits import shuffled_split
from signalframe.plans import (
    download,
    feed,
    files,
    model_store,
    screens,
    stores,
    submissions,
)
from signalframe.sources.csv_files import CsvArchive
from signalframe.sources.folders import VersionedFolder
from signalframe.sources.histories import read_symbol_list
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import read_table
from tests.awkward_data import walk
from tests.builders import (
    read_csv_rows,
    day,
    with_failing_column,
    make_quote_feed,
    prices,
    quote,
    snapshot_mtimes,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

RUN_DATE = day(100)


def current(spark, folder) -> Path:
    return Path(VersionedFolder(spark, str(folder)).current())


def make_universe(spark, *symbols):
    return table(spark, "universe", [(symbol,) for symbol in symbols])


def test_download_writes_one_file_per_symbol_without_duplicates_after_restart(
    spark, tmp_path
):
    quotes = make_quote_feed(spark, **{"BRK.B": [3, 4], "A": [5]})
    universe = make_universe(spark, "BRK.B", "A", "GONE")
    with pytest.raises(Exception, match="stopped"):
        download.run_download(
            universe, with_failing_column(quotes), str(tmp_path), RUN_DATE
        )
    assert not list(tmp_path.rglob("failed"))
    for _ in range(2):
        download.run_download(universe, quotes.repartition(3), str(tmp_path), RUN_DATE)
    assert read_csv_rows(current(spark, tmp_path) / "histories" / "ticker=BRK.B") == [
        ["Date", "High", "Low", "Open", "Close", "Volume", "Adj Close", "Name"],
        ["2024-01-01", "2.0", "1.0", "1.5", "3.0", "100", "3.0", "BRK.B"],
        ["2024-01-02", "2.0", "1.0", "1.5", "4.0", "100", "4.0", "BRK.B"],
    ]
    assert download.read_downloaded_bars(spark, str(tmp_path)).count() == 3
    assert collect_sorted_tuples(
        download.read_latest_failures(spark, str(tmp_path))
    ) == [("GONE",)]


def test_folder_download_output_is_readable_by_file_jobs(spark, tmp_path):
    series = {
        ".SPX": [3, None],
        "A": [1e-7, -1],
        "A_B": [7, 8, 12345678.9],
        "X:Y": [None],
        "A/B": [1],
        "L" * 247: [1],
    }
    quotes = make_quote_feed(spark, **series)
    universe = make_universe(spark, *series, "A", "NO,DATA", None)
    output_dirs = str(tmp_path / "files"), str(tmp_path / "matrix")
    with pytest.raises(Exception, match="stopped"):
        download.run_folder_download(
            universe, with_failing_column(quotes), *output_dirs, RUN_DATE
        )
    download.run_folder_download(universe, quotes, *output_dirs, day(1))
    assert collect_sorted_tuples(
        download.run_folder_download(universe, quotes, *output_dirs, RUN_DATE)
    ) == [
        (".SPX", "written", ".SPX_data.csv", 2, 1, ".SPX", 1, day(1), 3.0),
        ("A", "written", "A_data.csv", 2, 1, "A", 3, day(3), 12345678.9),
        ("A/B", "bad_name", *[None] * 7),
        ("A_B", "written", "A_B_data.csv", 3, 0, "A", 3, day(3), 12345678.9),
        ("L" * 247, "bad_name", *[None] * 7),
        ("NO,DATA", "no_data", *[None] * 7),
        ("X:Y", "written", "X:Y_data.csv", 1, 1, "X:Y", 0, None, None),
    ]
    assert (tmp_path / "files" / ".SPX_data.csv").read_text().splitlines() == [
        "Date,High,Low,Open,Close,Volume,Adj Close,Name",
        "2024-01-01,2.0,1.0,1.5,3.0,100,3.0,.SPX",
        "2024-01-02,2.0,1.0,1.5,,100,,.SPX",
    ]
    assert (
        read_symbol_list(
            spark, str(current(spark, tmp_path / "matrix" / "failed"))
        ).count()
        == 3
    )


def test_retry_adds_only_failed_symbols_and_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path)
    download.run_download(
        make_universe(spark, "A", "B", "C"),
        make_quote_feed(spark, A=[1]),
        output_dir,
        RUN_DATE,
    )
    download_mtimes = snapshot_mtimes(output_dir)
    download.run_retry(make_quote_feed(spark, A=[9, 9], B=[2]), output_dir, RUN_DATE)
    retry_mtimes = snapshot_mtimes(output_dir)
    download.run_retry(make_quote_feed(spark, A=[9, 9], B=[2]), output_dir, RUN_DATE)
    assert (
        download_mtimes.items() < retry_mtimes.items()
        and snapshot_mtimes(output_dir) == retry_mtimes
    )
    assert collect_sorted_tuples(download.read_latest_failures(spark, output_dir)) == [
        ("C",)
    ]
    download.run_retry(make_quote_feed(spark, B=[9], C=[3]), output_dir, RUN_DATE)
    assert not (current(spark, output_dir) / "failed").exists()
    assert collect_sorted_tuples(
        download.read_downloaded_bars(spark, output_dir), "symbol", "close_price"
    ) == [("A", 1), ("B", 2), ("C", 3)]


def test_cleaning_quarantines_with_reasons_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    rows = [quote(1, "A", 1, 5.0), quote(2, "A", 2, None), quote(3, "A", 3, -1.0)]
    rows += [quote(4, None, 1, 5.0), quote(5, "A", None, 5.0)]
    feed.run_cleaning(make_quote_feed(spark, OLD=[1, 0]), str(tmp_path))
    assert collect_sorted_tuples(
        feed.run_cleaning(table(spark, "quotes", rows), str(tmp_path))
    ) == [("A", day(1), 5.0, 1)]
    reasons = collect_sorted_tuples(
        spark.read.parquet(str(current(spark, tmp_path) / "part=quarantine")),
        "quote_id",
        "reason",
    )
    assert reasons == [
        (2, "missing_close"),
        (3, "bad_close"),
        (4, "missing_symbol"),
        (5, "missing_date"),
    ]


def test_file_jobs_report_skipped_files_and_quarantined_lines(spark, tmp_path):
    # The malformed files are synthetic.
    file_contents = {
        "A_data.csv": "Date,Close\n2024-01-01,1\n\noops",
        "B_data.csv": "<html>",
        "C_data.csv": "",
        "notes": "x",
    }
    folder = CsvArchive(
        table(spark, "quote_files", list(file_contents.items()))
    ).unpack(str(tmp_path / "in"))
    assert collect_sorted_tuples(
        files.run_matrix_build(folder, str(tmp_path / "matrix"))
    ) == [("A", day(1), 1.0)]
    skipped = dict(read_csv_rows(current(spark, tmp_path / "matrix") / "skipped"))
    assert skipped == {
        "file_name": "status",
        "B_data.csv": "bad_header",
        "C_data.csv": "empty",
        "notes": "ignored",
    }
    files.run_validation(folder, str(tmp_path / "checks"))
    quarantine = spark.read.parquet(
        str(current(spark, tmp_path / "checks") / "quarantine")
    )
    assert collect_sorted_tuples(quarantine) == [("A_data.csv", 4, "oops")]


def test_leaderboard_job_resumes_from_failed_stage_and_writes_reports(
    spark, tmp_path, monkeypatch
):
    series = {
        "FLAT": [5] * 30,
        "FEW": [1, 2],
        **{f"S_{n}": walk(60, n) for n in range(7)},
    }
    quotes = make_quote_feed(spark, **series)
    universe = make_universe(spark, *series)
    run_dir = tmp_path / f"{RUN_DATE}-10y"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(screens, "leaderboard_summary", lambda leaderboard: 1 / 0)
        screens.run_leaderboard(universe, quotes, str(tmp_path), RUN_DATE)
    stage_mtimes = {
        stage: snapshot_mtimes(run_dir / stage) for stage in ("download", "matrix")
    }
    leaderboard = screens.run_leaderboard(
        universe, with_failing_column(quotes), str(tmp_path), RUN_DATE
    )
    assert stage_mtimes == {
        stage: snapshot_mtimes(run_dir / stage) for stage in stage_mtimes
    }
    assert_same_rows(
        leaderboard,
        screens.run_universe_screen(quotes.repartition(3), str(tmp_path / "direct")),
        tolerance=0,
    )
    assert_same_rows(
        leaderboard,
        screens.run_leaderboard(
            universe, with_failing_column(quotes), str(tmp_path), RUN_DATE
        ),
    )

    results_dir = current(spark, run_dir / "screen")
    ranked = collect_sorted_tuples(
        leaderboard, "place", "stock", "strat", "performance"
    )
    expected_rows = [
        [stock, strategy, repr(performance)]
        for _, stock, strategy, performance in ranked
    ]
    assert read_csv_rows(results_dir / "leaderboard") == [
        ["stock", "strat", "performance"],
        *expected_rows,
    ]
    assert dict(read_csv_rows(results_dir / "skipped")) == {
        "symbol": "status",
        "FLAT": "one_class",
        "FEW": "too_short",
    }
    summary = [
        line.split()[1]
        for line in (results_dir / "summary.txt").read_text().splitlines()
    ]
    assert (
        summary[:5] == [row[0] for row in expected_rows[:5]]
        and sum(map(int, summary[5:])) == 7
    )


def test_strategy_names_round_trip_through_leaderboard_csv(spark, tmp_path):
    signals = table(
        spark,
        "signals",
        [(" A", 'deep, "value"', day(2), -1), ("B", "réversion ", day(2), 1)],
    )
    submissions.run_strategy_ranking(
        signals, make_quote_feed(spark, **{" A": [4, 1], "B": [1, 2]}), str(tmp_path)
    )
    assert [row[:2] for row in read_csv_rows(tmp_path)[1:]] == [
        [" A", 'deep, "value"'],
        ["B", "réversion "],
    ]


def test_incremental_model_refresh_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path
):
    store_path = str(tmp_path / "models")
    unchanged_prices = walk(40, 4)
    initial_quotes = make_quote_feed(
        spark,
        GROWN=walk(30, 1),
        FEW=[1, 2],
        SAME=unchanged_prices,
        GONE=walk(30, 5),
        FLAT=walk(30, 6),
    )
    quotes = make_quote_feed(
        spark,
        NEW=walk(40, 3),
        GROWN=walk(300, 1),
        FEW=walk(50, 2),
        SAME=unchanged_prices,
        FLAT=[5] * 30,
    )
    model_store.run_model_fit(initial_quotes, store_path)
    report = model_store.run_model_refresh(quotes, store_path)
    assert collect_sorted_tuples(
        report, "symbol", "change_type", "old_status", "status", "n_rows"
    ) == [
        ("FEW", "update", "too_short", "fitted", 44),
        ("FLAT", "update", "fitted", "one_class", 24),
        ("GONE", "delete", "fitted", None, None),
        ("GROWN", "update", "fitted", "fitted", 294),
        ("NEW", "insert", None, "fitted", 34),
        ("SAME", "unchanged", "fitted", "fitted", 34),
    ]
    assert "SAME" not in {
        row.symbol
        for row in spark.read.parquet(str(current(spark, store_path))).collect()
    }
    assert (
        report.filter(
            "greatest(hits_log_reg, hits_gauss_nb, hits_svm) <= n_rows AND low_edge < 0"
        ).count()
        == 4
    )
    rebuild_report = model_store.run_model_refresh(quotes, str(tmp_path / "fresh"))
    assert_same_rows(
        *(
            df.dropna(subset="status").drop("change_type", "old_status")
            for df in (report, rebuild_report)
        )
    )
    refresh_mtimes = snapshot_mtimes(store_path)
    positions = model_store.run_next_day(
        quotes, store_path, str(tmp_path / "positions")
    )
    assert snapshot_mtimes(store_path) == refresh_mtimes
    assert dict(collect_sorted_tuples(positions, "symbol", "last_date")).keys() == {
        "FEW",
        "GROWN",
        "NEW",
        "SAME",
    }


def test_interrupted_fit_preserves_committed_batches(spark, tmp_path, monkeypatch):
    model_table = model_store.get_model_table(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    histories = prices(spark, **{f"S{n}": [1, 2] for n in range(2_500)})

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        model_store.refresh_models(histories, model_table)
    change_counts = dict(
        model_store.refresh_models(histories, model_table)
        .groupBy("change_type")
        .count()
        .collect()
    )
    assert 700 < change_counts["unchanged"] == 2_500 - change_counts["insert"] < 1_000


def test_refreshed_model_store_matches_fit_on_full_feed(spark, awkward_dir):
    refreshed = model_store.refresh_model_store(spark, awkward_dir).dropna(
        subset="status"
    )
    unpivot_expr = "stack(3, 'log_reg', hits_log_reg, 'gauss_nb', hits_gauss_nb, 'svm', hits_svm) AS (model_name, n_hits)"
    actual = refreshed.selectExpr("symbol", "status", "n_rows", unpivot_expr)
    assert_same_rows(
        actual, model_store.fit_model_store(spark, awkward_dir).select(actual.columns)
    )


def test_failed_merge_leaves_store_readable_and_retry_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path)
    correction = table(spark, "quotes", [quote(9, "A", 1, 7.0, published=3)])
    stores.run_price_merge(make_quote_feed(spark, A=[1]), store_path, batch_no=0)
    with pytest.raises(Exception, match="stopped"):
        stores.run_price_merge(with_failing_column(correction), store_path, batch_no=1)
    assert collect_sorted_tuples(
        stores.get_close_table(spark, store_path).read(), "close_price", "n_updates"
    ) == [(1.0, 0)]
    for _ in range(2):
        stores.run_price_merge(correction, store_path, batch_no=1)
    assert collect_sorted_tuples(
        stores.get_close_table(spark, store_path).read(),
        "close_price",
        "inserted_by",
        "n_updates",
    ) == [(7.0, 0, 1)]


def test_incremental_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    quotes = read_table(spark, awkward_dir, "quotes")
    since = dt.date(2024, 1, 1)
    refreshed, rebuilt = (
        stores.get_feature_table(spark, str(tmp_path / name))
        for name in ("refreshed", "rebuilt")
    )
    stores.run_feature_build(published(quotes, before=since), refreshed.path)
    stores.run_feature_build(quotes, rebuilt.path)
    changes = stores.run_feature_refresh(quotes, refreshed.path, since)
    assert set(collect_sorted_tuples(changes, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_same_rows(refreshed.read(), rebuilt.read(), tolerance=1e-12)
    refresh_mtimes = snapshot_mtimes(refreshed.path)
    assert stores.run_feature_refresh(quotes, refreshed.path, since).isEmpty()
    assert snapshot_mtimes(refreshed.path) == refresh_mtimes
