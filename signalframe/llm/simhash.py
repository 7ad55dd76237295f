"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints differ in at most ``2h`` bits if and only if some *variant* is within ``h`` bits of both. Each distinct
fingerprint therefore emits its Hamming ball of half the radius (2,081 variants for a distance of four), and
fingerprints are matched on equal variants.

A variant's shuffle key is its *cell*, a bucket defined by the parities of a few groups of its bits. All variants of one
fingerprint in one cell are shuffled as a single row and expanded afterwards, which makes the shuffle fifteen times
smaller. Flipping any bit changes the cell, so even a dense cluster of near duplicates spreads over many cells;
identical fingerprints are deduplicated first.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_group_ids, concat_ranges, find_run_starts
from signalframe.llm.components import connected_components
from signalframe.llm.frames import document_key, map_texts, unique_column_name
from signalframe.llm.joins import salted_join
from signalframe.llm.words import TokenizedTexts
from signalframe.session import materialize, get_task_count

SEED = 42
MAX_DISTANCE = 6
MIN_CELL_BITS = 16
VARIANTS_PER_CELL = 1 << 16


def simhash(text: Column | str, width: int = 4) -> Column:
    """Return a text's signed 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ``width`` ASCII-lowercased words joined by a space, duplicates included. A shorter text forms a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, lower=True)
        shingle_starts, shingle_ends, shingle_counts = words.shingles(width)
        data, offsets = words.spaced()
        spans = zip(
            offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
        )
        hash_fn = xxhash.xxh64_intdigest
        hashes = np.array(
            [hash_fn(data[start:end], SEED) for start, end in spans], np.uint64
        )
        nonempty = np.flatnonzero(shingle_counts)
        group_starts = find_run_starts(sizes_to_group_ids(shingle_counts))
        fingerprints = np.zeros(len(texts), np.uint64)
        # Each pass counts two bits at once, in the two halves of a 64-bit sum.
        for bit in range(32):
            packed_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), group_starts)
            majority = (
                packed_counts.view(np.uint32).reshape(-1, 2)
                > shingle_counts[nonempty, None] // 2
            )
            fingerprints[nonempty] |= (
                majority.astype(np.uint32).view(np.uint64).ravel() << bit
            )
        return pa.array(fingerprints.view(np.int64))

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def simhash_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``distance`` are connected; zero is not treated specially. ``component_id`` is
    the smallest ``doc_id`` in the connected component, including the row's own, and is null only if all of them are.
    """
    groups = _with_component_roots(
        docs.select(F.col("doc_id").alias("member"), "text"), width, distance
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("member", hex_fingerprint, "leader").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) from each :func:`simhash_groups` group.

    Ties between different texts with the same id are broken by text hash. Only one copy of a duplicated row is kept.
    """
    key_col, row_number_col, is_duplicate_col = (
        unique_column_name(docs, name) for name in ("member", "copy", "follows")
    )
    member_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), document_key().alias("document")
    )
    groups = _with_component_roots(
        docs.select(member_key.alias("member"), "text"), width, distance
    )
    duplicate_keys = (
        groups.filter(F.col("member") != F.col("leader"))
        .select(F.col("member").alias(key_col))
        .distinct()
    )
    # The window and the join share one shuffle of the texts only if the join key exactly matches its materialized type.
    keyed_docs = docs.withColumn(
        key_col, member_key.cast(groups.schema["member"].dataType)
    )
    keyed_docs = keyed_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
    ).filter(F.col(row_number_col) == 1)
    # Use an outer join because Spark would push an anti join below the row deduplication step.
    flagged = keyed_docs.join(
        duplicate_keys.withColumn(is_duplicate_col, F.lit(True)), key_col, "left"
    )
    return flagged.filter(F.col(is_duplicate_col).isNull()).drop(
        key_col, row_number_col, is_duplicate_col
    )


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return verified edges between the distinct values of ``fingerprint`` that differ in at most ``distance`` bits.

    Fingerprints that share a variant are linked to one hub among them rather than pairwise, which yields the same
    connected components as linking all matching pairs. The result may contain duplicate edges.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    ball = _HammingBall(distance, fingerprints.count())
    n_partitions = get_task_count(fingerprints.sparkSession)
    with_home_cell = (
        fingerprints.select("fingerprint")
        .repartition(n_partitions, "fingerprint")
        .withColumn("home", ball.home_cell())
    )
    cells = with_home_cell.select(
        "fingerprint", "home", F.explode(F.lit(ball.cell_steps)).alias("step")
    )
    cells = cells.select(
        F.col("home").bitwiseXOR(F.col("step")).alias("cell"), "fingerprint"
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_cell(batches):
            yield pa.record_batch(list(ball.links(*rows)), ["one", "other"])

    return (
        cells.repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(emit_edges, "one bigint, other bigint")
    )


def _with_component_roots(members: DataFrame, width: int, distance: int) -> DataFrame:
    """Map ``(member, text)`` rows to ``member``, ``fingerprint`` and ``leader``, the component's smallest member."""
    members = materialize(
        members.select("member", simhash("text", width).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("own"))
    )
    roots = connected_components(find_hamming_edges(distinct_fingerprints, distance))
    components = roots.union(
        roots.select("root", "root").toDF("node", "root").distinct()
    ).toDF("fingerprint", "root")
    min_members = materialize(
        components.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("shared"))
    )
    representatives = distinct_fingerprints.join(
        salted_join(components, min_members, ["root"], ["fingerprint"]),
        "fingerprint",
        "left",
    )
    representatives = materialize(
        representatives.select(
            "fingerprint", F.coalesce("shared", "own").alias("leader")
        )
    )
    return salted_join(members, representatives, ["fingerprint"], ["member"])


def _batch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch ``(cell, fingerprint)`` rows so that no cell spans two batches. The input must be sorted by cell."""
    carryover = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_cell_start]
        carryover = rows[:, last_cell_start:]
    yield carryover


class _HammingBall:
    """Bit-flip masks within half of ``distance``, grouped by the XOR offset from a fingerprint's cell to the variant's.

    The number of cells grows with the number of fingerprints to keep each cell small. This does not affect the edges.
    """

    def __init__(self, distance: int, n_fingerprints: int):
        self.distance = distance
        bit_combinations = (
            bits
            for n_bits in range((distance + 1) // 2 + 1)
            for bits in combinations(range(64), n_bits)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        ).view(np.int64)
        self.cell_bits = max(
            (n_fingerprints * len(flip_masks) // VARIANTS_PER_CELL).bit_length(),
            MIN_CELL_BITS,
        )
        self.flips = flip_masks[np.argsort(self.cells(flip_masks))]
        cell_offsets = self.cells(self.flips)
        self.cell_steps, self.starts, self.sizes = np.unique(
            cell_offsets, return_index=True, return_counts=True
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Compute each value's cell by XOR-folding it into ``cell_bits`` bits."""
        chunks = [
            values.view(np.uint64) >> shift for shift in range(0, 64, self.cell_bits)
        ]
        return np.bitwise_xor.reduce(chunks).view(np.int64) & (
            (1 << self.cell_bits) - 1
        )

    def home_cell(self) -> Column:
        """Return the Spark expression equivalent to :meth:`cells` for the ``fingerprint`` column."""
        cell = F.col("fingerprint")
        for shift in range(self.cell_bits, 64, self.cell_bits):
            cell = cell.bitwiseXOR(F.shiftrightunsigned("fingerprint", shift))
        return cell.bitwiseAND((1 << self.cell_bits) - 1)

    def links(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Expand each row into its variants and return edges between fingerprints that share a variant."""
        group_indices = np.searchsorted(
            self.cell_steps, cells ^ self.cells(fingerprints)
        )
        flip_masks = self.flips[
            concat_ranges(self.starts[group_indices], self.sizes[group_indices])
        ]
        variants = np.repeat(fingerprints, self.sizes[group_indices]) ^ flip_masks
        sorted_variants = np.sort(variants)
        shared_variants = pa.array(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        collision_indices = pc.indices_nonzero(
            pc.is_in(variants, shared_variants)
        ).to_numpy()
        variants = variants[collision_indices]
        flip_masks = flip_masks[collision_indices]
        # A fingerprint within distance // 2 of a variant matches all others that share it. Every matching pair has a
        # variant with such a fingerprint, so using it as the hub preserves connectivity, even for odd distances.
        order = np.lexsort(
            [
                variants ^ flip_masks,
                _bit_count(flip_masks) > self.distance // 2,
                variants,
            ]
        )
        members = (variants ^ flip_masks)[order]
        run_starts = find_run_starts(variants[order])
        hubs = np.repeat(members[run_starts], np.diff(run_starts, append=len(members)))
        is_match = (members != hubs) & (_bit_count(members ^ hubs) <= self.distance)
        edges = pa.table({"one": members[is_match], "other": hubs[is_match]})
        edges = edges.group_by(["one", "other"], use_threads=False).aggregate([])
        return edges["one"].combine_chunks(), edges["other"].combine_chunks()


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
