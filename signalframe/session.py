"""Spark session helpers for configuration, parallelism, and truncating lineage through shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_ACTIONS = 4

T = TypeVar("T")


def get_session(app_name: str = "signalframe") -> SparkSession:
    """Get or create the session for a CLI run. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Recording a Python call site per column operation takes longer than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The studies share most of their generated code, but it exceeds the default codegen cache size.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the task count for a CPU-bound stage, targeting ``waves`` tasks per core.

    The session's shuffle and initial AQE partition counts are lower bounds, except that Spark's default of 200 is
    ignored in local mode.
    """
    shuffle_count = (
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        if _is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    aqe_count = spark.conf.get(INITIAL_PARTITIONS, None)
    return max(
        int(shuffle_count or 0),
        int(aqe_count or 0),
        waves * spark.sparkContext.defaultParallelism,
    )


def get_listing_options(spark: SparkSession) -> dict[str, str]:
    """Return options that limit file listing to one wave of tasks instead of one task per small path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        )
    }


@contextmanager
def default_options(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for options that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a bounded thread pool so that small jobs do not leave the cluster idle.

    Waits for all actions to finish before returning the results or raising the first error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it survives executor loss. Preserves partitioning and order."""
    spark = frame.sparkSession
    root = _get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large ``frame`` as a scratch Parquet table, enabling pruning and exact size statistics."""
    return materialize_parquet(
        frame, new_scratch_path(frame.sparkSession, "table"), partition_by
    )


def materialize_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet to a new ``path`` and read it back."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalframe-"))
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
