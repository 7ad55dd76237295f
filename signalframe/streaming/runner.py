"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

import math
from collections.abc import Callable, Iterator, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from signalframe.session import (
    SHUFFLE_PARTITIONS,
    default_options,
    get_listing_options,
    new_scratch_path,
    get_task_count,
)
from signalframe.sources.folders import count_files
from signalframe.sources.tables import SCHEMAS, read_table, table_path

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3
UNLIMITED_FILE_AGE = "3650000d"
SWEEP_SECONDS = 60
# Keeps memory use low while far exceeding the number of distinct dates of a skewed symbol.
ROWS_PER_CHUNK = 100_000

# Late data must never be dropped, so state never expires. Unless the session overrides these settings, store state
# off-heap in RocksDB, checkpoint it incrementally, and skip row counting on writes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader with no effective file age limit.

    By default, Spark skips files more than a week older than the newest one, which would drop backfills.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared schema of table ``name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise its rows are first copied, in order, to smaller files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    n_files = count_files(spark, path)
    if n_files < n_batches:
        path = new_scratch_path(spark, name)
        n_files = n_batches * spark.sparkContext.defaultParallelism
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        n_files = count_files(spark, path)
    return read_table_stream(
        spark, path, name, get_replay_batch_size(n_files, n_batches)
    )


def get_replay_batch_size(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the number of files per batch that splits a replay evenly, capped at ``FILES_PER_BATCH``."""
    return min(max(math.ceil(n_files / n_batches), 1), FILES_PER_BATCH)


def deduplicate_within_chunks(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``, within each chunk of a partition.

    Stateful operators shuffle their input without pre-aggregation. This acts as a map-side combine, reducing a hot
    key to one row per chunk before the shuffle.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            table = pa.Table.from_batches(chunk).combine_chunks()
            if order_by:
                table = table.sort_by([(name, "ascending") for name in order_by])
            indexed = table.select(list(keys)).append_column(
                "row", [np.arange(len(table))]
            )
            last_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "max")]
            )
            yield from table.take(last_indices["row_max"]).to_batches()

    return stream.mapInArrow(deduplicate_partition, stream.schema)


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    periodic_callback: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` with each micro-batch of ``stream`` and its ID, resuming from ``checkpoint_dir``.

    The query stops after processing all available data unless a ``trigger_interval``, such as '1 minute', is given.
    An interrupted batch is reprocessed after a restart, so ``process_batch`` must be idempotent.
    ``periodic_callback`` runs between batches about once a minute, and again when the query ends.
    """
    write_lock = Lock()

    def process_batch_with_lock(batch: DataFrame, batch_id: int) -> None:
        with write_lock:
            process_batch(batch, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch_with_lock)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    spark = stream.sparkSession
    options = {
        **STATE_STORE_DEFAULTS,
        **get_listing_options(spark),
        SHUFFLE_PARTITIONS: str(get_task_count(spark)),
    }
    with default_options(spark, options):
        query = writer.start()
        try:
            while not query.awaitTermination(SWEEP_SECONDS):
                with write_lock:
                    periodic_callback()
            periodic_callback()
        finally:
            query.stop()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_CHUNK:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk
