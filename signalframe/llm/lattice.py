"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from signalframe.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
    hash_to_uniform,
)
from signalframe.llm.words import to_binary_array, code_point_start_mask, concat_utf8

SPACE_MARK = "▁"
# Maximum number of sampling steps vectorized across chunks. Affects only performance, never the sampled result.
STEPS_SIDE_BY_SIDE = 64


@dataclass(frozen=True)
class PieceVocabulary:
    """Piece bytes (``spellings``) and log ``weights``, indexed by piece id. Control pieces have a weight of ``-inf``.

    ``byte_ids`` are the 256 byte-fallback pieces used to encode out-of-vocabulary characters, and ``prefix`` is the
    string that the model prepends to each text.
    """

    spellings: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray
    prefix: str = " "

    @classmethod
    def load(cls, model_path: str, alpha: float = 1.0) -> "PieceVocabulary":
        """Load a model file. ``alpha`` scales the log weights: 0 makes all segmentations equally likely.

        Unigram model scores are log probabilities. BPE model scores only give the merge order, so BPE pieces are
        weighted by Zipf's law on their merge rank. The model must use byte fallback and must not normalize text.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in ids if model.is_byte(piece_id)]
        probe = "A  ﬁ "
        normalized = model.normalize(probe).replace(SPACE_MARK, " ")
        if len(byte_ids) != 256 or normalized not in (probe, f" {probe}"):
            raise ValueError(
                "Only models with byte fallback and without text normalization encode losslessly."
            )
        weights = np.array([model.get_score(piece_id) for piece_id in ids])
        piece_bytes = [
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in ids
        ]
        special_ids = [
            i
            for i in ids
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        ]
        normal_ids = np.setdiff1d(ids, special_ids + byte_ids)
        if (weights == weights.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            weights[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        weights[byte_ids] = weights[normal_ids].min()
        weights *= alpha
        weights[special_ids] = -np.inf
        for piece_id in special_ids:
            piece_bytes[piece_id] = b""
        for value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([value])
        return cls(
            piece_bytes, weights, np.array(byte_ids), normalized.removesuffix(probe)
        )


class PieceIndex:
    """Lookup structures for a vocabulary, built once per task."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.spellings = pa.array(vocabulary.spellings, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        data = np.frombuffer(b"".join(vocabulary.spellings), np.uint8)
        starts = sizes_to_offsets(self.lengths)
        self.is_character = (
            np.diff(sizes_to_offsets(code_point_start_mask(data))[starts]) == 1
        )
        # Build a byte trie level by level. State 0 is both the root and the sentinel for a missing child.
        pieces = np.setdiff1d(
            np.flatnonzero(np.isfinite(vocabulary.weights)), vocabulary.byte_ids
        )
        states = np.zeros(len(self.lengths), np.int64)
        slots = []
        self.joinable = np.zeros((256, 256), bool)
        for depth in range(self.lengths[pieces].max()):
            active_pieces = pieces[self.lengths[pieces] > depth]
            positions = starts[active_pieces] + depth
            level_slots, slot_indices = np.unique(
                states[active_pieces] * 256 + data[positions], return_inverse=True
            )
            states[active_pieces] = slot_indices + 1 + sum(map(len, slots))
            slots.append(level_slots)
            if depth:
                self.joinable[data[positions - 1], data[positions]] = True
        slots = np.concatenate(slots)
        self.children = np.zeros((len(slots) + 1) * 256, np.min_scalar_type(len(slots)))
        self.children[slots] = np.arange(1, len(slots) + 1)
        self.piece_at = np.full(len(slots) + 1, -1, np.int32)
        self.piece_at[states[pieces]] = pieces

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the model's prefix."""
        list_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        _, offsets, data = self.spellings.take(ids.flatten()).buffers()
        texts = to_binary_array(data, np.frombuffer(offsets, np.int64)[list_offsets])
        prefix = self.vocabulary.prefix
        texts = pc.if_else(
            pc.starts_with(texts, prefix),
            pc.binary_replace_slice(texts, 0, len(prefix), ""),
            texts,
        )
        return pc.if_else(ids.is_valid(), texts, None)


class Lattice:
    """Segmentation lattice for a slice of texts, with the exact probability of each piece given its start position.

    Texts are split into *chunks* at byte boundaries that no piece spans, and each distinct chunk is processed once. A
    *node* is a position in a distinct chunk. ``nodes`` maps every byte of the texts to its node, and ``text_starts``
    holds each text's start offset. The outgoing edges of node ``n`` are ``first_edges[n]:first_edges[n + 1]``.
    ``pieces``, ``log_probs`` and ``steps`` hold each edge's piece id, log probability and length in bytes.
    """

    def __init__(self, index: PieceIndex, texts: pa.Array):
        prefix = index.vocabulary.prefix
        data, offsets = concat_utf8(texts, before=prefix)
        self.text_ends = offsets[1:]
        self.text_starts = np.where(
            np.diff(offsets) > len(prefix), offsets[:-1], self.text_ends
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~index.joinable.ravel()[
            data[:-1].astype(np.int64) << 8 | data[1:]
        ] & code_point_start_mask(data[1:])
        is_boundary[offsets] = True
        self.cuts = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, self.cuts).dictionary_encode()
        sizes = pc.binary_length(chunks.dictionary).to_numpy()
        chunk_bytes = np.frombuffer(
            chunks.dictionary.buffers()[2], np.uint8, sizes.sum()
        )
        chunk_starts = sizes_to_offsets(sizes)
        # Number nodes by distance to the end of their chunk so that the backward pass reads contiguous ranges.
        remaining = np.repeat(chunk_starts[1:], sizes) - np.arange(len(chunk_bytes))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(chunk_bytes) + 1, np.int32)
        node_at[positions] = np.arange(len(positions))
        self.nodes = node_at[
            concat_ranges(chunk_starts[chunks.indices.to_numpy()], np.diff(self.cuts))
        ]
        remaining = remaining[positions]
        self.first_edges, self.pieces = _build_edges(
            index, chunk_bytes, positions, remaining
        )
        self.steps = index.lengths.astype(np.min_scalar_type(index.lengths.max())).take(
            self.pieces
        )
        sources = sizes_to_group_ids(np.diff(self.first_edges))
        self._onward = self.steps * (self.steps < remaining[sources])
        targets = np.where(
            self._onward, node_at[positions[sources] + self.steps], len(positions)
        )
        weights = index.vocabulary.weights.take(self.pieces)
        self.log_probs = _normalize_edge_weights(
            weights, sources, targets, self.first_edges, remaining
        )
        self._shares = np.exp(self.log_probs)
        self._shares[self.first_edges[1:] - 1] = np.inf

    def sample(
        self, text_indices: np.ndarray, starts: np.ndarray, seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample one path from each offset in ``starts`` to the end of its text, and return each path's edges.

        ``text_indices`` must be ascending. Sampling is vectorized across chunks. Each random draw depends only on the
        path's seed and the distance from the path's start.
        """
        first = np.searchsorted(self.cuts, starts, "right") - 1
        last = np.searchsorted(self.cuts, self.text_ends[text_indices])
        positions = np.maximum(
            self.cuts[concat_ranges(first, last - first)],
            np.repeat(starts, last - first),
        )
        salts = np.repeat(seeds - starts.view(np.uint64), last - first)
        sampled_edges = np.full(len(self.nodes), -1, np.int32)
        for _ in range(STEPS_SIDE_BY_SIDE):
            if not len(positions):
                break
            sampled_edges[positions] = edges = self._draw_edges(positions, salts)
            steps = self._onward[edges]
            active = np.flatnonzero(steps > 0)
            positions = (positions + steps)[active]
            salts = salts[active]
        for position, salt in zip(positions.tolist(), salts):
            visited, edges = self._finish_chunk(position, salt)
            sampled_edges[visited] = edges
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[piece_starts].astype(np.int64),
            np.searchsorted(piece_starts, starts),
        )[1:]

    def _draw_edges(
        self, positions: np.ndarray, salts: np.ndarray | np.uint64
    ) -> np.ndarray:
        """Sample one outgoing edge at each position according to the edge probabilities."""
        edges = self.first_edges.take(self.nodes.take(positions))
        residual = (
            hash_to_uniform(mix64(salts + positions.view(np.uint64)))
            - self._shares[edges]
        )
        pending = np.arange(len(edges))
        while len(to_advance := np.flatnonzero(residual >= 0)):
            pending = pending[to_advance]
            edges[pending] = next_edges = edges[pending] + 1
            residual = residual[to_advance] - self._shares[next_edges]
        return edges

    def _finish_chunk(
        self, position: int, salt: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample an edge at every remaining byte of a long chunk, then trace the path's positions and edges."""
        positions = np.arange(
            position, self.cuts[np.searchsorted(self.cuts, position, "right")]
        )
        edges = self._draw_edges(positions, salt)
        steps = self.steps[edges].tolist()
        visited = []
        offset = 0
        while offset < len(steps):
            visited.append(offset)
            offset += steps[offset]
        return positions[visited], edges[visited]


def _build_edges(
    index: PieceIndex,
    chunk_bytes: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once. Return per-node edge offsets and edge piece ids, longest first."""
    nodes, states, matches = (
        np.arange(len(positions)),
        np.zeros(len(positions), np.int64),
        [],
    )
    needs_fallback = np.ones(len(positions), bool)
    while len(nodes):
        states = index.children[
            states * 256 + chunk_bytes[positions[nodes] + len(matches)]
        ].astype(np.int64)
        pieces = index.piece_at[states]
        hits = np.flatnonzero(pieces >= 0)
        matched_nodes, pieces = nodes[hits], pieces[hits]
        matches.append((matched_nodes, pieces))
        needs_fallback[matched_nodes[index.is_character[pieces]]] = False
        active = np.flatnonzero((states > 0) & (remaining[nodes] > len(matches)))
        nodes, states = nodes[active], states[active]
    matches.insert(
        0,
        (
            np.flatnonzero(needs_fallback),
            index.vocabulary.byte_ids[chunk_bytes[positions[needs_fallback]]],
        ),
    )
    edge_offsets = sizes_to_offsets(
        np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=len(positions)
        )
    )
    edge_pieces = np.empty(edge_offsets[-1], np.int32)
    write_offsets = edge_offsets[1:].copy()
    for nodes, pieces in matches:
        write_offsets[nodes] = slots = write_offsets[nodes] - 1
        edge_pieces[slots] = pieces
    return edge_offsets, edge_pieces


def _normalize_edge_weights(
    weights: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    edge_offsets: np.ndarray,
    remaining: np.ndarray,
) -> np.ndarray:
    """Convert edge log weights to log probabilities conditional on the source node, using the backward algorithm."""
    log_beta = np.zeros(len(remaining) + 1)
    level_offsets = [*find_run_starts(remaining).tolist(), len(remaining)]
    for start, end in zip(level_offsets, level_offsets[1:]):
        edges = slice(edge_offsets[start], edge_offsets[end])
        weights[edges] += log_beta.take(targets[edges])
        log_beta[start:end] = np.logaddexp.reduceat(
            weights[edges], edge_offsets[start:end] - edges.start
        )
    return weights - log_beta[sources]
