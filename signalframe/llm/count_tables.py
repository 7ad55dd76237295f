"""Count tables aggregated by key in Spark and stored as sorted hash arrays that workers memory-map.

*Records* are a two-dimensional ``uint64`` array with one row per field: the key fields followed by the counts.
Tasks pre-aggregate their records before the shuffle and send one compressed block to each shard, so even a hot key
covering a third of the corpus causes no shuffle skew. A single task then merges and writes each shard.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.arrays import mix64, find_run_starts
from signalframe.session import default_options, get_task_count
from signalframe.sources.folders import make_folder

BLOCK_SCHEMA = "shard int, block binary"
FLUSH_RECORDS = 1 << 19
# Linux allows about 65,000 memory mappings per process by default, and a model has several tables.
MAX_MAPPED_SHARDS = 12_000


def hash_keys(keys: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per key from one array per key field. Collision-free for single-field keys."""
    hashes = np.uint64(0)
    for field in keys:
        hashes = mix64(hashes + field)
    return hashes


@dataclass(frozen=True)
class CountTable:
    """A mapping from keys of ``key_width`` fields to ``count_width`` counts, stored as one file per shard.

    Each file stores the key hashes in ascending order. The leading bits index a directory of buckets with about
    sixteen entries each, and the next ``tail_bits`` bits are stored per entry. With 32 tail bits the false positive
    rate is about 1 in 250 million lookups, regardless of table size; with 64 the full hash is compared. Counts are
    dictionary-encoded: each distinct row of counts is stored once and referenced by index.
    """

    uri: str
    shards: int
    key_width: int
    count_width: int
    tail_bits: int = 64

    @classmethod
    def create(
        cls, spark: SparkSession, parent_dir: str, shards: int, **layout: int
    ) -> "CountTable":
        """Create an unwritten table in a new folder under ``parent_dir``, which must be accessible to all executors."""
        return cls(
            make_folder(spark, f"{parent_dir}/counts-{uuid.uuid4().hex}"),
            shards,
            **layout,
        )

    def blocks(self, batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's records in bounded chunks and yield batches matching :data:`BLOCK_SCHEMA`."""
        buffer = []
        for records in batches:
            buffer.append(records)
            if sum(chunk.shape[1] for chunk in buffer) >= FLUSH_RECORDS:
                yield self._deal(np.hstack(buffer) if len(buffer) > 1 else records)
                buffer = []
        if buffer:
            yield self._deal(np.hstack(buffer))

    def reduce(
        self,
        blocks: DataFrame,
        callback: Callable[
            [int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch] | None
        ],
    ) -> DataFrame:
        """Shuffle ``blocks`` and call ``callback(shard, hashes, records)`` with each shard's sums, sorted by hash.

        The result contains any blocks returned by ``callback``, so one table can be chained into the next.
        """
        spark = blocks.sparkSession

        def reduce_shard(rows: pa.Table) -> pa.Table:
            n_fields = self.key_width + self.count_width
            decompressor = zstandard.ZstdDecompressor()
            chunks = [
                _decompress_records(decompressor, block, n_fields)
                for block in rows["block"].drop_null().to_pylist()
            ]
            sums = self._sum(np.hstack([np.zeros((n_fields, 0), np.uint64), *chunks]))
            del chunks
            return pa.Table.from_batches(
                [
                    _block_batch([], []),
                    *(callback(rows["shard"][0].as_py(), *sums) or ()),
                ]
            )

        shard_placeholders = spark.range(self.shards).select(
            F.col("id").cast("int"), F.lit(None).cast("binary")
        )
        partitioned_df = blocks.union(shard_placeholders).repartitionById(
            min(self.shards, get_task_count(spark)), "shard"
        )
        return partitioned_df.groupBy("shard").applyInArrow(reduce_shard, BLOCK_SCHEMA)

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from ascending ``hashes`` and one row of ``counts`` per field. Idempotent on task retry."""
        bucket_bits = max(len(hashes).bit_length() - 4, 1)
        _, unique_indices, codes = np.unique(
            hash_keys(counts), return_index=True, return_inverse=True
        )
        arrays = {
            "directory": _downcast(
                np.searchsorted(
                    hashes >> (64 - bucket_bits),
                    np.arange((1 << bucket_bits) + 1, dtype=np.uint64),
                )
            ),
            "tails": self._tails(hashes, bucket_bits),
            "codes": _downcast(codes),
            **{
                f"count_{i}": _downcast(field[unique_indices])
                for i, field in enumerate(counts)
            },
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            f"{self.uri}/{_shard_file_name(shard)}"
        )
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(tmp_path, path)

    def share(self, spark: SparkSession) -> None:
        """Distribute the written table to workers with ``addFile``. Mounted folders are memory-mapped in place."""
        if urlparse(self.uri).scheme != "file":
            spark.sparkContext.addFile(self.uri, recursive=True)

    def map_shard(self, shard: int) -> list[np.ndarray]:
        """Memory-map a shard and return read-only views of its directory, tails, codes and distinct counts."""
        parsed_uri = urlparse(self.uri)
        folder = unquote(parsed_uri.path)
        if parsed_uri.scheme != "file":
            folder = SparkFiles.get(folder.rpartition("/")[2])
        with pa.memory_map(f"{folder}/{_shard_file_name(shard)}") as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    def reader(
        self, n_fields: int | None = None
    ) -> Callable[[Iterable[np.ndarray]], np.ndarray]:
        """Return a lookup function giving one row per stored field, with zeros for missing keys. Maps shards lazily."""
        map_shard = lru_cache(MAX_MAPPED_SHARDS)(self.map_shard)

        def look_up(keys: Iterable[np.ndarray]) -> np.ndarray:
            hashes = hash_keys(keys)
            shards = self._shards_of(hashes)
            order = np.argsort(shards, kind="stable")
            result = np.zeros((n_fields or self.count_width, len(hashes)), np.int64)
            for key_indices in np.split(order, find_run_starts(shards[order]))[1:]:
                directory, tails, codes, *counts = map_shard(
                    int(shards[key_indices[0]])
                )
                hit_indices, entries = self._search(
                    directory, tails, hashes[key_indices]
                )
                key_indices = key_indices[hit_indices]
                count_indices = codes[entries].astype(np.int64)
                for result_row, field in zip(result, counts):
                    result_row[key_indices] = field[count_indices]
            return result

        return look_up

    def _search(
        self, directory: np.ndarray, tails: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket. Returns the indices of the matched hashes and of their entries."""
        bucket_bits = (len(directory) - 1).bit_length() - 1
        buckets = (hashes >> (64 - bucket_bits)).astype(np.int64)
        target_tails = self._tails(hashes, bucket_bits)
        entries = directory[buckets].astype(np.int64)
        ends = directory[buckets + 1].astype(np.int64)
        non_empty = np.flatnonzero(entries < ends)
        entries = entries[non_empty]
        last_entries = ends[non_empty] - 1
        target_tails = target_tails[non_empty]
        for power in reversed(
            range(int((last_entries - entries).max(initial=0)).bit_length())
        ):
            probes = np.minimum(entries + (1 << power), last_entries)
            entries += (probes - entries) * (tails[probes] <= target_tails)
        is_match = tails[entries] == target_tails
        return non_empty[is_match], entries[is_match]

    def _sum(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_keys(records[: self.key_width])
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        first_indices = order[starts]
        keys = [field[first_indices] for field in records[: self.key_width]]
        sums = [
            np.add.reduceat(field[order], starts) for field in records[self.key_width :]
        ]
        return hashes[first_indices], np.stack(keys + sums)

    def _deal(self, records: np.ndarray) -> pa.RecordBatch:
        hashes, records = self._sum(records)
        shards = self._shards_of(hashes)
        order = np.argsort(records[0])
        order = order[np.argsort(shards[order], kind="stable")]
        starts = find_run_starts(shards[order])
        compressor = zstandard.ZstdCompressor(level=1)
        chunks = np.split(records.take(order, axis=1), starts, axis=1)[1:]
        return _block_batch(
            shards[order[starts]].tolist(),
            [_compress_records(compressor, chunk) for chunk in chunks],
        )

    def _shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.shards).astype(np.min_scalar_type(self.shards))

    def _tails(self, hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
        return (hashes << bucket_bits >> (64 - self.tail_bits)).astype(
            f"uint{self.tail_bits}"
        )


def run(blocks: DataFrame) -> None:
    """Execute a chain of :meth:`CountTable.reduce` calls to write its tables, then clean up the shuffle files."""
    with default_options(
        blocks.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        blocks.write.format("noop").mode("append").save()


def _compress_records(
    compressor: zstandard.ZstdCompressor, records: np.ndarray
) -> bytes:
    """Delta-encode the first field, which must be sorted ascending, and compress all fields by byte plane."""
    records = records.copy()
    records[0, 1:] = np.diff(records[0])
    widths = [
        max((int(max_value).bit_length() + 7) // 8, 1)
        for max_value in records.max(axis=1)
    ]
    planes = records.view(np.uint8).reshape(len(records), -1, 8)
    stream = compressor.compressobj(size=sum(widths) * records.shape[1])
    chunks = [bytes(widths)]
    for field, width in zip(planes, widths):
        for plane in field.T[:width]:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _decompress_records(
    decompressor: zstandard.ZstdDecompressor, block: bytes, n_fields: int
) -> np.ndarray:
    plane_mask = np.arange(8) < np.frombuffer(block, np.uint8, n_fields)[:, None]
    planes = np.frombuffer(decompressor.decompress(block[n_fields:]), np.uint8).reshape(
        plane_mask.sum(), -1
    )
    records = np.zeros((n_fields, planes.shape[1]), np.uint64)
    records.view(np.uint8).reshape(n_fields, -1, 8).transpose(0, 2, 1)[
        plane_mask
    ] = planes
    records[0] = np.cumsum(records[0])
    return records


def _block_batch(shards: list[int], blocks: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.arrow"
