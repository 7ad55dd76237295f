"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

1. Recompression assigns each window an anchor symbol, about one per ten words. Spark counts the anchors; windows whose
   anchor occurs only once cannot be duplicates.
2. The remaining candidate windows get a 96-bit key, derived from their anchor and all their words, and are counted too.
3. Windows that neither count proves unique are removed.

Both counts use map-side aggregation and return only keys that occur *once*. Anchors and windows are never join keys, so
even a passage shared by a third of all documents causes no skew. Both joins reuse a single shuffle of the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import (
    spans_to_mask,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from signalframe.llm.frames import (
    nondeterministic_arrow_udf,
    document_key,
    slice_batches,
    unique_column_name,
    with_struct_fields,
)
from signalframe.llm.recompression import group_windows_by_anchor
from signalframe.llm.words import TokenizedTexts, to_binary_array, sequence_hashes

MAX_WIDTH = 1 << 16
MAX_ROUNDS = 31
SLICE_BYTES = 1 << 20

# (name, extra) is the window key and (id, digest) the document key. `windows` packs a run of windows into one integer:
# the position of the first window and the number that follow it.
_WINDOW_KEY_SCHEMA = "name bigint, extra int, id bigint, digest int, windows bigint"


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 35, rounds: int = 3
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``width``-word window that also occurs elsewhere in ``docs``.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    overlapping ones and those within one document or in duplicate rows. Adds ``n_words`` and ``n_removed``. Only the
    words and their trailing whitespace are removed, so null texts and texts without duplicates are unchanged.
    Other columns are preserved regardless of their names, and empty input returns an empty DataFrame.
    Recompression ``rounds`` affect only performance; anchors are sparsest when their contexts span about half a window.
    """
    if not 0 < width <= MAX_WIDTH or not 0 <= rounds <= MAX_ROUNDS:
        raise ValueError(
            f"The width must be between 1 and {MAX_WIDTH}, and there can be at most {MAX_ROUNDS} rounds."
        )
    key_col, by_anchor_col, by_words_col = (
        unique_column_name(docs, name) for name in ("document", "by_anchor", "by_words")
    )

    def compute_anchor_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            words = TokenizedTexts(batch["text"])
            starts, _ = words.windows(width)
            run_starts, anchors = group_windows_by_anchor(
                words.hashes(), starts, width, rounds
            )
            run_lengths = np.diff(run_starts, append=len(starts))
            yield _window_key_batch(
                anchors,
                np.zeros_like(anchors),
                batch[key_col],
                words,
                starts[run_starts],
                run_lengths,
            )

    def compute_window_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            words = TokenizedTexts(batch["text"])
            word_hashes, (starts, _) = words.hashes(), words.windows(width)
            run_starts, anchors = group_windows_by_anchor(
                word_hashes, starts, width, rounds
            )
            is_candidate = ~_window_start_mask(words, batch[by_anchor_col])[starts]
            anchors = np.repeat(anchors, np.diff(run_starts, append=len(starts)))[
                is_candidate
            ]
            starts = starts[is_candidate]
            yield _window_key_batch(
                sequence_hashes(word_hashes, starts, starts + width),
                anchors,
                batch[key_col],
                words,
                starts,
                1,
            )

    def deduplicate_texts(texts: pa.Array, unique_windows: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "cleared": unique_windows})
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(chunk["text"], chunk["cleared"], width)
                for chunk in slice_batches([batch])
            ]
        )

    keyed_docs = docs.withColumn(key_col, document_key())
    unique_by_anchor = _find_unique_windows(
        keyed_docs.select(key_col, "text").mapInArrow(
            compute_anchor_keys, _WINDOW_KEY_SCHEMA
        )
    ).toDF(key_col, by_anchor_col)
    candidates = keyed_docs.join(unique_by_anchor, key_col, "left")
    # Pass in all columns so that Spark sees the same document shuffle under both joins and reuses the exchange.
    # Unused columns get positional names because mapInArrow rejects duplicate names and names containing a dot.
    indexed_columns = enumerate(map(str.lower, candidates.columns))
    renamed = candidates.toDF(
        *(
            name if name in (key_col, by_anchor_col, "text") else f"other_{n}"
            for n, name in indexed_columns
        )
    )
    unique_by_words = _find_unique_windows(
        renamed.mapInArrow(compute_window_keys, _WINDOW_KEY_SCHEMA)
    ).toDF(key_col, by_words_col)
    unique_windows = F.flatten(F.array_compact(F.array(by_anchor_col, by_words_col)))
    result = nondeterministic_arrow_udf(
        deduplicate_texts, "text string, n_words bigint, n_removed bigint"
    )("text", unique_windows)
    return with_struct_fields(
        candidates.join(unique_by_words, key_col, "left"), result
    ).drop(key_col, by_anchor_col, by_words_col)


def _window_key_batch(
    hashes: np.ndarray,
    extra_bits: np.ndarray,
    doc_keys: pa.Array,
    words: TokenizedTexts,
    starts: np.ndarray,
    run_lengths: np.ndarray | int,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    ids, digests = doc_keys.take(text_indices).flatten()
    packed_runs = (starts - words.offsets[text_indices]) * MAX_WIDTH + run_lengths - 1
    columns = [
        hashes.view(np.int64),
        extra_bits.astype(np.int32),
        ids,
        digests,
        packed_runs,
    ]
    return pa.record_batch(columns, ["name", "extra", "id", "digest", "windows"])


def _find_unique_windows(window_keys: DataFrame) -> DataFrame:
    """Collect, per document, the windows whose key occurs exactly once in the corpus."""
    location_aggs = [
        F.any_value(column).alias(column) for column in ("id", "digest", "windows")
    ]
    unique_keys = (
        window_keys.groupBy("name", "extra")
        .agg(*location_aggs, F.count("*").alias("count"))
        .filter(F.col("count") == 1)
    )
    return unique_keys.groupBy(F.struct("id", "digest")).agg(F.collect_list("windows"))


def _window_start_mask(words: TokenizedTexts, packed_runs: pa.Array) -> np.ndarray:
    """Return a mask of the words that start a window listed in their text's ``packed_runs``."""
    run_starts, n_following = np.divmod(packed_runs.flatten().to_numpy(), MAX_WIDTH)
    run_starts += np.repeat(
        words.offsets[:-1], packed_runs.value_lengths().fill_null(0).to_numpy()
    )
    mask = np.zeros(len(words), bool)
    mask[concat_ranges(run_starts, n_following + 1)] = True
    return mask


def _remove_duplicate_spans(
    texts: pa.Array, unique_windows: pa.Array, width: int
) -> pa.Array:
    words = TokenizedTexts(texts)
    starts, _ = words.windows(width)
    starts = starts[~_window_start_mask(words, unique_windows)[starts]]
    removed_words = np.flatnonzero(spans_to_mask(starts, starts + width, len(words)))
    text_indices = sizes_to_group_ids(words.counts)[removed_words]
    text_ends = words.text_starts[1:] - 1
    removed_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[removed_words + 1],
            text_ends[text_indices],
        )
        - words.starts[removed_words]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[removed_words], removed_lengths)] = keep_mask[
        text_ends
    ] = False
    lengths = (
        text_ends
        - words.text_starts[:-1]
        - np.bincount(text_indices, removed_lengths, len(texts)).astype(np.int64)
    )
    deduplicated = (
        to_binary_array(words.data[keep_mask], sizes_to_offsets(lengths))
        .view(pa.large_string())
        .cast(texts.type)
    )
    fields = [
        pc.if_else(texts.is_valid(), deduplicated, texts),
        words.counts,
        np.bincount(text_indices, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
