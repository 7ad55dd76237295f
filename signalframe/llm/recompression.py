"""Recompression (Jeż, 2015) of word sequences, used to select an anchor symbol for each window.

Each round first collapses every run of identical symbols into one symbol, then partitions the alphabet into left and
right sets and merges every adjacent left-right pair into one symbol. Symbol ids and the partition are derived by
hashing the content and round number, so they are consistent across tasks without a shared corpus-wide dictionary.

Identical passages are parsed identically except near their boundaries. Each symbol tracks its *context*, the span of
words that determined it: the same symbol is produced wherever those words occur. A window's *anchor* is the
highest-level symbol whose context lies inside the window, so identical windows always have the same anchor, and
adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from signalframe.llm.arrays import mix64, find_run_starts
from signalframe.llm.words import sequence_hashes

WINDOWS_PER_CHUNK = 1 << 18


class Symbols(NamedTuple):
    """A parsed sequence: each symbol's hash id (``names``), length in words, and context range ``[lows, highs)``."""

    names: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int) -> list[Symbols]:
    """Return the initial word-level symbol sequence, followed by the sequence after each recompression round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)]
    for salt in mix64(np.arange(rounds, dtype=np.uint64)):
        levels.append(_compress_pairs(_compress_runs(levels[-1]), salt))
    return levels


def group_windows_by_anchor(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows that share the same anchor occurrence. Window ``starts`` must be ascending.

    Returns the index of each group's first window and its anchor key, a hash of the symbol and its context. Words
    outside a window never affect its anchor, so texts can be concatenated and very long ones processed in chunks.
    """
    group_starts = [np.zeros(0, np.int64)]
    anchor_keys = [np.zeros(0, np.uint64)]
    for offset in range(0, len(starts), WINDOWS_PER_CHUNK):
        chunk = starts[offset : offset + WINDOWS_PER_CHUNK]
        local_starts, keys = _group_chunk_by_anchor(
            word_hashes[chunk[0] : chunk[-1] + width], chunk - chunk[0], width, rounds
        )
        group_starts.append(offset + local_starts)
        anchor_keys.append(keys)
    return np.concatenate(group_starts), np.concatenate(anchor_keys)


def _group_chunk_by_anchor(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, rounds: int
) -> tuple[np.ndarray, ...]:
    levels = recompress(word_hashes, rounds)
    heights = np.repeat(np.arange(len(levels)), [len(level.names) for level in levels])
    ids, lengths, lows, highs = map(np.concatenate, zip(*levels))
    # Rank by level, then length, then id, then rightmost position. This order is independent of the window's offset.
    ranks = (
        heights << 58
        | np.minimum(lengths, 255).astype(np.int64) << 50
        | (ids >> 48 << 34).view(np.int64)
    )
    ranks |= np.arange(len(ids))
    eligible = np.flatnonzero((highs - lows <= width) & (lows >= 0))
    max_ranks = _range_maxima(
        np.maximum(highs[eligible] - width, 0),
        lows[eligible] + 1,
        ranks[eligible],
        len(word_hashes),
    )
    anchors = max_ranks[starts] & ((1 << 34) - 1)
    group_starts = find_run_starts(anchors)
    group_anchors = anchors[group_starts]
    return group_starts, ids[group_anchors] ^ sequence_hashes(
        word_hashes, lows[group_anchors], highs[group_anchors]
    )


def _compress_runs(symbols: Symbols) -> Symbols:
    """Collapse runs of identical symbols. A run's context includes both neighbours, as they determine its bounds."""
    starts = find_run_starts(symbols.names)
    sizes = np.diff(starts, append=len(symbols.names))
    ids = symbols.names[starts]
    repeated = np.flatnonzero(sizes > 1)
    ids[repeated] = mix64(mix64(ids[repeated]) + sizes[repeated].view(np.uint64))
    lows, highs = _padded_context_bounds(symbols)
    return Symbols(
        ids,
        _group_sums(symbols.lengths, starts + sizes),
        lows[starts],
        highs[starts + sizes],
    )


def _compress_pairs(symbols: Symbols, salt: np.uint64) -> Symbols:
    """Merge each adjacent left-right pair into one symbol.

    An unpaired symbol's context includes the neighbour that prevented the merge: the next symbol for a left symbol,
    and the previous one for a right symbol.
    """
    is_right = mix64(symbols.names ^ salt).view(np.int64) < 0
    first_idx = np.flatnonzero(np.append(True, is_right[:-1] | ~is_right[1:]))
    last_idx = np.append(first_idx[1:], len(is_right)) - 1
    ids = symbols.names[first_idx]
    paired = np.flatnonzero(last_idx > first_idx)
    ids[paired] = mix64(mix64(ids[paired] + salt) ^ symbols.names[last_idx[paired]])
    lows, highs = _padded_context_bounds(symbols)
    lengths = _group_sums(symbols.lengths, last_idx + 1)
    return Symbols(
        ids,
        lengths,
        lows[first_idx + ~is_right[first_idx]],
        highs[last_idx + ~is_right[last_idx]],
    )


def _padded_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return context bounds with an out-of-range sentinel prepended to the starts and appended to the ends."""
    return np.append(np.int32(-1), symbols.lows), np.append(
        symbols.highs, symbols.highs[-1] + 1
    )


def _group_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(values, dtype=np.int32)[ends - 1], prepend=np.int32(0))


def _range_maxima(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each of ``size`` positions, the maximum value among the half-open ranges that contain it.

    Uses a reverse sparse table: each range is stored as two blocks of power-of-two length, and each block's value is
    propagated down to its two halves.
    """
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    blocks = np.zeros((powers.max() + 1, size), np.int64)
    np.maximum.at(blocks.ravel(), powers * size + starts, values)
    np.maximum.at(blocks.ravel(), powers * size + ends - (1 << powers), values)
    for power in range(len(blocks) - 1, 0, -1):
        half = 1 << power - 1
        parents = blocks[power]
        children = blocks[power - 1]
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return blocks[0]
