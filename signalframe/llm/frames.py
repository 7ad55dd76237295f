"""DataFrame helpers for passing texts to Python in size-bounded slices and avoiding temporary column name collisions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_offsets, find_run_starts

SLICE_BYTES = 2 << 20
BYTES_PER_VOCABULARY_SHARD = 32 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(sizes_to_offsets(lengths)[:-1] // slice_bytes)
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, count)
        # Workers are reused across tasks, and Arrow would otherwise hold on to freed memory that later stages need.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text. Each task calls ``make_mapper`` once and applies the result to every slice."""

    def apply_mapper(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in text_batches:
            slices = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
            yield pa.concat_arrays([mapper(batch["text"]) for batch in slices])

    return nondeterministic_arrow_udf(apply_mapper, return_type)(text)


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs once per row. Spark would inline a deterministic UDF into filters on its result."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def estimate_vocabulary_shards(docs: DataFrame) -> int:
    """Estimate how many vocabulary shards are needed for each to fit in a task, even if every word is distinct."""
    return (
        docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_VOCABULARY_SHARD + 1


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"),
        F.hash("text").alias("digest"),
    )
