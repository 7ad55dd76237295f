"""Tokenization of text batches into flat arrays, and hashing of word sequences."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalframe.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mask_to_spans,
)

WHITESPACE = " \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation

# The base of the polynomial hash of word sequences. It is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0xD1342543DE82EF95


def concat_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated UTF-8 bytes and per-text offsets."""
    before, after, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.large_string()).fill_null(""), after, separator
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_point_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


class TokenizedTexts:
    """A batch of texts split into words on ASCII ``separators``, with optional ASCII lowercasing.

    ``data`` holds the texts' bytes, each text followed by a space and beginning at ``text_starts``. Word ``i`` is
    ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: str = WHITESPACE
    ):
        self.data, self.text_starts = concat_utf8(
            pc.ascii_lower(texts) if lower else texts, after=" "
        )
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators.encode())] = False
        self._inside = is_word_byte[self.data]
        self.starts, self.ends = mask_to_spans(self._inside)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
        words = to_binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
            ),
            words.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        hashes, indices = self.vocabulary()
        return hashes[indices]

    def frequencies(
        self, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary index and term frequency of each (text, word) pair, ordered by text."""
        pairs, occurrences = np.unique(
            sizes_to_group_ids(self.counts) << 32 | indices, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, occurrences

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle starts, exclusive ends and counts per text. A text of 1 to ``width`` words is one shingle."""
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return starts, starts + np.repeat(widths, counts), counts

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words with one space after each, and return the bytes and word offsets."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data.tobytes(), offsets


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit hash of the words in each ``[start, end)`` range."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
