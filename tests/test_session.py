"""Tests for scratch paths, task counts and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from signalframe.session import (
    INITIAL_PARTITIONS,
    SHUFFLE_PARTITIONS,
    new_scratch_path,
    run_concurrently,
    get_task_count,
)


def make_fake_session(master: str, options: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with four cores, since tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        defaultParallelism=4,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    conf = SimpleNamespace(get=lambda key, default="200": options.get(key, default))
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        new_scratch_path(make_fake_session("local[4]", {}), "job")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "job")


@pytest.mark.parametrize(
    "master, partitions, tasks",
    [
        ("local[4]", None, 8),
        ("local[4]", "64", 64),
        ("yarn", None, 200),
        ("yarn", "2", 8),
    ],
)
def test_task_count(master, partitions, tasks):
    assert (
        get_task_count(
            make_fake_session(
                master, {SHUFFLE_PARTITIONS: partitions} if partitions else {}
            ),
            waves=2,
        )
        == tasks
    )


def test_task_count_uses_aqe_initial_partitions_on_cluster():
    assert (
        get_task_count(make_fake_session("yarn", {INITIAL_PARTITIONS: "5000"})) == 5000
    )


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
