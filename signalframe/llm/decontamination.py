"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's distinct shingles found in the document. Words
are compared after lowercasing A-Z, with ASCII punctuation treated as a separator.

Jaccard signatures cannot detect ten shingles among ten thousand, so items are partitioned by size and each partition
gets its own sketch (after Zhu et al., 2016). An item's sketch is a bottom-k MinHash: its ``k`` smallest shingle hashes,
where ``k`` slightly exceeds the number of missing shingles allowed for the partition's largest item. A document's
sketch for a partition is its hashes up to the maximum value in those item sketches. A contained item therefore always
shares several sketch values with the document, so there are no false negatives, and a single common phrase does not
produce a candidate. Candidates are then verified against all shingles. Both joins are salted to handle skew, since many
documents may contain the same phrase or item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_group_ids
from signalframe.llm.frames import (
    document_key,
    map_texts,
    slice_batches,
    unique_column_name,
    with_struct_fields,
)
from signalframe.llm.joins import salted_join
from signalframe.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    sequence_hashes,
)
from signalframe.session import materialize

# Extra sketch values beyond the allowed number of missing shingles, so a candidate must match at least this many.
MIN_SKETCH_MATCHES = 4
# The benchmark shingle filter is capped at 2**29 bits (64 MB). Saturation only increases false positives.
FILTER_BITS_PER_SHINGLE = 4096
MAX_FILTER_BITS = 29
# Spark builds bitmaps in pages of 2**15 bits.
PAGE_BITS = 15


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one row per document and ``(item_id, text)`` benchmark item with containment of at least ``threshold``.

    Columns are ``doc_id``, ``item_id``, the item's ``n_shingles`` of ``width`` words, ``n_shared`` and ``containment``.
    An item shorter than ``width`` words is a single shingle, and an item with no words never matches. Duplicate rows in
    either table are counted once, and null ids are preserved.
    """
    return _find_matches(docs, items, threshold, width).drop("document")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` for which :func:`find_benchmark_matches` finds a match."""
    join_key = unique_column_name(docs, "document")
    contaminated = materialize(
        _find_matches(docs, items, threshold, width)
        .select(F.col("document").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    index = materialize(_sketch_items(items, threshold, width)).filter(
        F.col("n_shingles") > 0
    )
    # Small enough to collect: one row per power-of-two size partition and shingle width.
    agg_exprs = F.max(F.array_max("sketch")).alias("ceiling"), F.sum(
        "n_shingles"
    ).alias("n_shingles")
    partitions = index.groupBy("partition", "width").agg(*agg_exprs).collect()
    bitmap = _build_shingle_filter(index, sum(row.n_shingles for row in partitions))
    doc_hashes = materialize(
        _prefilter_documents(docs, bitmap, sorted({row.width for row in partitions}))
    )

    max_hashes = dict(sorted((row.partition, row.ceiling) for row in partitions))
    max_hashes = F.create_map(
        *(F.lit(value) for entry in max_hashes.items() for value in entry)
    ).cast("map<int, bigint>")
    sketch = F.filter("hashes", lambda value: value <= F.col("ceiling"))
    probes = doc_hashes.select(
        "document", "hashes", F.explode(max_hashes).alias("partition", "ceiling")
    )
    probes = probes.select("document", "partition", F.explode(sketch).alias("value"))
    postings = index.select(
        "item", "needed", "partition", F.explode("sketch").alias("value")
    )
    hits = salted_join(probes, postings, ["partition", "value"], ["document"])
    hit_counts = hits.groupBy("document", "item", "needed").count()
    candidates = materialize(
        hit_counts.filter(F.col("count") >= F.col("needed")).select("document", "item")
    )

    n_shared = F.size(F.array_intersect("shingles", "hashes")).cast("long")
    candidate_items = salted_join(candidates, index, ["item"], ["document"])
    scored_df = candidate_items.join(doc_hashes, "document").withColumn(
        "n_shared", n_shared
    )
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return scored_df.filter(
        F.col("n_shingles") - F.col("n_shared")
        <= _max_missing_shingles(F.col("n_shingles"), threshold)
    ).select(
        "document", "doc_id", "item.item_id", "n_shingles", "n_shared", containment
    )


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    return size - F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))


def _sketch_items(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Compute each item's shingles, size partition, sketch and the number of sketch matches a candidate needs."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        starts, ends, counts = words.shingles(width)
        hash_sets = _distinct_hashes_per_text(
            sizes_to_group_ids(counts),
            sequence_hashes(words.hashes(), starts, ends),
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [np.minimum(words.counts, width), hash_sets], ["width", "shingles"]
        )

    df = items.select(
        F.struct("item_id", F.xxhash64("text").alias("digest")).alias("item"), "text"
    ).distinct()
    df = with_struct_fields(
        df,
        map_texts(
            "text", lambda: hash_shingles, "width bigint, shingles array<bigint>"
        ),
    ).drop("text")
    df = df.withColumn("n_shingles", F.size("shingles").cast("long"))
    df = df.withColumn("partition", F.length(F.bin("n_shingles")))
    sketch_size = (
        _max_missing_shingles(F.pow(F.lit(2), "partition") - 1, threshold)
        + MIN_SKETCH_MATCHES
    ).cast("int")
    df = df.withColumn("sketch", F.slice("shingles", 1, sketch_size))
    return df.withColumn(
        "needed",
        F.size("sketch") - _max_missing_shingles(F.col("n_shingles"), threshold),
    )


def _build_shingle_filter(index: DataFrame, n_shingles: int) -> np.ndarray:
    """Build a bounded-size bitmap filter indexed by the low bits of each benchmark shingle hash."""
    bits = min(
        max((n_shingles * FILTER_BITS_PER_SHINGLE).bit_length(), PAGE_BITS),
        MAX_FILTER_BITS,
    )
    positions = index.select(F.explode("shingles").alias("bit")).withColumn(
        "bit", F.pmod("bit", F.lit(1 << bits))
    )
    pages = positions.groupBy(F.shiftright("bit", PAGE_BITS)).agg(
        F.bitmap_construct_agg(F.col("bit") % 2**PAGE_BITS)
    )
    bitmap = np.zeros((2 ** (bits - PAGE_BITS), 2**PAGE_BITS // 8), np.uint8)
    for page, page_bytes in pages.collect():
        bitmap[page] = np.frombuffer(page_bytes, np.uint8)
    return bitmap.ravel()


def _prefilter_documents(
    docs: DataFrame, bitmap: np.ndarray, widths: list[int]
) -> DataFrame:
    """Return each document's shingle hashes that pass the bitmap filter. Only hashes are shuffled, never the texts."""
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = broadcast_bitmap.value
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            word_hashes = words.hashes()
            text_ids = [np.zeros(0, np.int64)]
            hit_hashes = [np.zeros(0, np.uint64)]
            for width in widths:
                starts, counts = words.windows(width)
                hashes = sequence_hashes(word_hashes, starts, starts + width)
                positions = hashes.view(np.int64) & (8 * len(bitmap) - 1)
                hits = np.flatnonzero(bitmap[positions >> 3] >> (positions & 7) & 1)
                text_ids.append(sizes_to_group_ids(counts)[hits])
                hit_hashes.append(hashes[hits])
            text_ids = np.concatenate(text_ids)
            hash_sets = _distinct_hashes_per_text(
                text_ids, np.concatenate(hit_hashes), len(batch)
            )
            yield batch.drop_columns("text").append_column("hashes", hash_sets).take(
                np.unique(text_ids)
            )

    keyed_df = docs.select(document_key().alias("document"), "doc_id", "text")
    schema = f"{keyed_df.drop('text').schema.toDDL()}, hashes array<bigint>"
    return keyed_df.mapInArrow(filter_batches, schema).distinct()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, lower=True, separators=WHITESPACE_AND_PUNCTUATION)


def _distinct_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    """Return each text's distinct hashes as signed integers in ascending order."""
    text_ids, hashes = np.unique(np.stack([text_ids, hashes.view(np.int64)]), axis=1)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32),
        hashes.copy(),
    )
