"""Tests for the command-line interface."""

import pytest

from signalframe import cli
from signalframe.sources.tables import table_path
from tests.builders import read_csv_rows


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"signalframe {job}" in capsys.readouterr().out


def test_download_matrix_and_screen_jobs_run_end_to_end(spark, awkward_dir, tmp_path):
    input_args = [
        "--universe",
        table_path(awkward_dir, "universe"),
        "--quotes",
        table_path(awkward_dir, "quotes"),
    ]
    cli.main(
        [
            "download",
            *input_args,
            "--run-date",
            "2024-01-31",
            "--years",
            "1",
            "--output",
            f"{tmp_path}/bars",
        ]
    )
    cli.main(
        [
            "download-matrix",
            "--download",
            f"{tmp_path}/bars",
            "--output",
            f"{tmp_path}/matrix",
        ]
    )
    dates = [row[0] for row in read_csv_rows(tmp_path / "matrix")[1:]]
    assert (
        "2023-01-31" <= dates[0] < "2023-02-03"
        and "2024-01-28" < dates[-1] <= "2024-01-31"
    )
    cli.main(
        [
            "screen-matrix",
            "--matrix",
            f"{tmp_path}/matrix",
            "--output",
            f"{tmp_path}/screen",
        ]
    )
    assert {"WALK", 'Q"U,O'} < {
        row[0] for row in read_csv_rows(tmp_path / "screen" / "v000001" / "leaderboard")
    }


def test_sheet_crossover_applies_window_args_and_reruns_from_cache(
    spark, awkward_dir, tmp_path, capsys
):
    outputs = []
    for source in (table_path(awkward_dir, "price_sheets"), str(tmp_path / "missing")):
        path_args = ["--cache", f"{tmp_path}/cache", "--output", f"{tmp_path}/result"]
        cli.main(
            [
                "sheet-crossover",
                "--source",
                source,
                *path_args,
                "--fast",
                "5",
                "--slow",
                "23",
            ]
        )
        outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert outputs[0] == outputs[1] and any(
        "twin.csv" in line and "|277 " in line for line in outputs[0]
    )
