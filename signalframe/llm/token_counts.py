"""Count tokens per span of a document, using a single encoding of the full text.

Encoding spans separately produces different tokens from those the model will see, and the counts do not add up. Each
text is therefore encoded once, and the tokens' character offsets are matched against the spans. An *attribution rule*
determines where a token that crosses a boundary is counted:

- ``first``: in the span containing its first character.
- ``last``: in the span containing its last character. This keeps a word's leading space with the word.
- ``proportional``: in each span, weighted by the fraction of its characters in that span.

Under every rule, the counts of spans that partition a text sum to the text's total. A token containing only some bytes
of a character is treated as covering that whole character.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from signalframe.llm.frames import slice_batches
from signalframe.llm.words import code_point_start_mask, concat_utf8

ATTRIBUTION_RULES = ("first", "last", "proportional")
# Pre-tokenization pattern of the public byte-level BPE vocabularies. Consuming whitespace in blocks gives the same
# matches, but prevents a run of a million spaces from overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""
SENTENCE_END = r"[.!?]\s+|\n\s*"

TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, part int, name string, start bigint, end bigint, "
    "n_tokens double, n_crossing bigint, doc_tokens bigint"
)
_SPAN_TYPE = "struct<name: string, start: bigint, end: bigint>"


def count_by_section(
    docs: DataFrame,
    ranks_path: str,
    boundary: str = SENTENCE_END,
    rule: str = "last",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens as in :func:`count_by_span`, splitting into unnamed sections after each ``boundary`` regex match.

    The sections cover the text without gaps or overlaps. A null or empty text has one empty section.
    """
    boundary_regex = re.compile(boundary)

    def split_sections(batch: pa.RecordBatch) -> tuple:
        starts, ends, span_counts = [], [], []
        for text in batch["text"].fill_null("").to_pylist():
            split_points = [
                offset
                for offset in map(re.Match.end, boundary_regex.finditer(text))
                if 0 < offset < len(text)
            ]
            starts += [0, *split_points]
            ends += [*split_points, len(text)]
            span_counts.append(len(split_points) + 1)
        return (
            np.array(span_counts),
            pa.nulls(len(starts), pa.string()),
            np.array(starts),
            np.array(ends),
        )

    return _count_tokens(
        docs.select(F.col("doc_id").cast("long"), "text"),
        split_sections,
        ranks_path,
        rule,
        pattern,
    )


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    ranks_path: str,
    separator: str = "\n",
    rule: str = "last",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Concatenate the ``fields`` columns with ``separator`` and count each field's tokens with :func:`count_by_span`.

    Each separator belongs to the preceding field, and null fields are treated as empty strings.
    """
    parts = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    parts = [*(F.concat(part, F.lit(separator)) for part in parts[:-1]), parts[-1]]
    spans, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        spans.append(F.struct(F.lit(field), start, end).cast(_SPAN_TYPE))
        start = end
    docs = df.select(
        "doc_id", F.concat(*parts).alias("text"), F.array(*spans).alias("spans")
    )
    return count_by_span(docs, "spans", ranks_path, rule, pattern)


def count_by_span(
    docs: DataFrame,
    spans: Column | str,
    ranks_path: str,
    rule: str = "last",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one :data:`TOKEN_COUNT_SCHEMA` row per (name, start, exclusive end) struct in a document's ``spans``.

    ``part`` is the zero-based span index, ``n_crossing`` counts tokens only partly inside the span, and ``doc_tokens``
    is the total for the text. Spans are in code points, may overlap or leave gaps, and are clipped to the text. A null
    start or end defaults to that of the text, and a document without spans produces no rows. ``ranks_path`` is a
    tiktoken rank file, read only by the submitting process. Special tokens are encoded as ordinary text, and invalid
    UTF-8 bytes count as replacement characters.
    """

    def extract_spans(batch: pa.RecordBatch) -> tuple:
        names, starts, ends = batch["spans"].flatten().flatten()
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        return (
            span_counts,
            names,
            starts.fill_null(0).to_numpy(),
            ends.fill_null(np.iinfo(np.int64).max).to_numpy(),
        )

    spans = (
        (F.col(spans) if isinstance(spans, str) else spans)
        .cast(f"array<{_SPAN_TYPE}>")
        .alias("spans")
    )
    return _count_tokens(
        docs.select(F.col("doc_id").cast("long"), "text", spans),
        extract_spans,
        ranks_path,
        rule,
        pattern,
    )


def attribute_tokens_to_spans(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's token count and number of boundary-crossing tokens. Tokens must be in text order."""
    boundaries = np.stack([span_starts, span_ends])
    n_started = np.searchsorted(token_starts, boundaries, "left")
    n_ended = np.searchsorted(token_ends, boundaries, "right")
    cumulative_counts = n_started if rule == "first" else n_ended
    fractions = np.zeros(boundaries.shape)
    if rule == "proportional":
        # At most one token crosses a boundary: the one that has started but not yet ended at that offset.
        is_crossed = n_started > n_ended
        token_indices = n_ended[is_crossed]
        fractions[is_crossed] = (
            boundaries[is_crossed] - token_starts[token_indices]
        ) / (token_ends[token_indices] - token_starts[token_indices])
    n_overlapping = n_started[1] - n_ended[0]
    n_contained = np.maximum(n_ended[1] - n_started[0], 0)
    return (cumulative_counts[1] - cumulative_counts[0]) + (
        fractions[1] - fractions[0]
    ), np.where(span_starts < span_ends, n_overlapping - n_contained, 0)


def _count_tokens(
    docs: DataFrame, get_spans: Callable, ranks_path: str, rule: str, pattern: str
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    rank_bytes = Path(ranks_path).read_bytes()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_batches(batches):
            tokenizer = tokenizer or _Tokenizer(rank_bytes, pattern)
            token_starts, token_ends, text_starts, doc_token_counts = tokenizer.spans(
                batch["text"]
            )
            span_counts, names, starts, ends = get_spans(batch)
            text_indices = sizes_to_group_ids(span_counts)
            text_offsets = text_starts[text_indices]
            text_lengths = np.diff(text_starts)[text_indices]
            starts = np.clip(starts, 0, text_lengths)
            ends = np.clip(ends, starts, text_lengths)
            token_counts, crossing_counts = attribute_tokens_to_spans(
                token_starts,
                token_ends,
                starts + text_offsets,
                ends + text_offsets,
                rule,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "part": (
                        np.arange(len(text_indices))
                        - sizes_to_offsets(span_counts)[text_indices]
                    ).astype(np.int32),
                    "name": names,
                    "start": starts,
                    "end": ends,
                    "n_tokens": token_counts,
                    "n_crossing": crossing_counts,
                    "doc_tokens": doc_token_counts[text_indices],
                }
            )

    return docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        count_partition_tokens, TOKEN_COUNT_SCHEMA
    )


class _Tokenizer:
    """A byte-level BPE tokenizer that derives token offsets from token byte lengths."""

    def __init__(self, rank_bytes: bytes, pattern: str):
        fields = rank_bytes.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self.encoding = tiktoken.Encoding(
            "counted", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    def spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token ends and text offsets (code points into the concatenated texts), and tokens per text."""
        token_ids = [
            self.encoding.encode_to_numpy(text or "", disallowed_special=())
            for text in texts.to_pylist()
        ]
        data, text_starts = concat_utf8(texts)
        byte_offsets = sizes_to_offsets(self.lengths[np.concatenate(token_ids)])
        if byte_offsets[-1] != len(data):
            raise ValueError("The split pattern must match every character of a text.")
        byte_to_char = sizes_to_offsets(code_point_start_mask(data))
        return (
            byte_to_char[byte_offsets[:-1] + 1] - 1,
            byte_to_char[byte_offsets[1:]],
            byte_to_char[text_starts],
            np.array(list(map(len, token_ids))),
        )
