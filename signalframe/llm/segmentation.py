"""SentencePiece encoding that samples distinct segmentations of each whole text, and the matching decoding.

Uses the Gumbel-top-k trick: adding Gumbel noise to the log probability of every segmentation and keeping the ``k``
largest samples them without replacement. The noise is drawn top-down: a set of segmentations is scored with the maximum
of its members' perturbed scores, and one subset inherits that score when the set is split. An A* search that always
splits the best set therefore finds the top ``k`` in order, without enumerating the rest (Maddison et al., 2014; Kool et
al., 2019).
"""

import heapq
import math
import random
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_offsets
from signalframe.llm.frames import slice_batches
from signalframe.llm.lattice import Lattice, PieceIndex, PieceVocabulary

# A lattice and its paths need on the order of a hundred times the memory of the input text.
SLICE_BYTES = 3 << 18

SAMPLE_SCHEMA = (
    "doc_id bigint, sample int, ids array<int>, n_pieces bigint, "
    "log_prob double, log_inclusion double, round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = 3,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Sample ``samples`` distinct segmentations per text (all of them if it has fewer) as :data:`SAMPLE_SCHEMA` rows.

    ``sample`` is the zero-based draw order, and ``log_prob`` is the natural log of the segmentation's probability given
    its text. ``log_inclusion`` is the log inclusion probability, so weighting samples by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimate. ``round_trip`` is true if the ids decode to the text.
    Sampling depends only on ``seed``, ``key`` and the text, so duplicate rows and retried tasks get the same results.
    A null or empty text has one segmentation with no ids. No shuffle is required.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed.")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_index = None
        for batch in slice_batches(batches, SLICE_BYTES):
            piece_index = piece_index or PieceIndex(vocabulary)
            yield _sample_batch(piece_index, batch, samples)

    seeded_docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64(F.lit(seed), key).alias("seed")
    )
    return seeded_docs.mapInArrow(encode, SAMPLE_SCHEMA)


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, nulls and unknown ids are skipped. Invalid UTF-8 bytes become replacement characters.
    """

    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_index = PieceIndex(vocabulary)
        for id_batch in id_batches:
            texts = piece_index.spell(id_batch).to_pylist()
            yield pa.array(
                [
                    None if text is None else text.decode(errors="replace")
                    for text in texts
                ],
                pa.string(),
            )

    return F.arrow_udf(decode, "string")(
        F.filter(
            ids, lambda piece_id: piece_id.between(0, len(vocabulary.spellings) - 1)
        )
    )


class _Branch(NamedTuple):
    """All paths with a given prefix: the first ``step`` of a sampled path's ``edges``, then ``turn``, up to ``place``."""

    edges: np.ndarray
    step: int
    turn: tuple[int, ...]
    place: int


class _DeviationRange(NamedTuple):
    """All paths that first deviate from a sampled path at a step in ``[low, high)``.

    ``costs[n]`` is the negative log probability of the sampled path's first ``n`` edges.
    """

    edges: np.ndarray
    costs: np.ndarray
    low: int
    high: int


class _SegmentationSearch:
    """A* search for one text: a priority queue, by perturbed score, of disjoint sets covering all unsampled paths."""

    def __init__(self, lattice: Lattice, text: int, seed: int):
        self.lattice = lattice
        self.start = lattice.text_starts.item(text)
        self.random = random.Random(seed % 2**64)
        self.agenda = []
        self.arrivals = count()
        self.drawn = []
        self._add(_Branch(np.zeros(0, np.int64), 0, (), self.start), self._gumbel(0.0))

    def best_value(self) -> float:
        """Split path sets until the best is a branch and return its score, or ``-inf`` if the queue is empty."""
        while self.agenda and isinstance(self.agenda[0][2], _DeviationRange):
            self._split(*self._take())
        return -self.agenda[0][0] if self.agenda else -math.inf

    def best_place(self) -> int:
        """Return the position in the concatenated texts from which the best branch continues."""
        return self.agenda[0][2].place

    def draw(self, suffix: np.ndarray) -> None:
        """Record the best branch's top path. It is distributed like any random continuation, such as ``suffix``."""
        branch, score = self._take()
        edges = np.concatenate(
            [branch.edges[: branch.step], np.array(branch.turn, np.int64), suffix]
        )
        costs = np.zeros(len(edges) + 1)
        np.add.accumulate(-self.lattice.log_probs.take(edges), out=costs[1:])
        self.drawn.append((edges, 0.0 - costs.item(-1)))
        self._add_detours(
            _DeviationRange(edges, costs, len(edges) - len(suffix), len(edges)), score
        )

    def _split(self, deviations: _DeviationRange, score: float) -> None:
        """Sample the step and edge where the set's top path deviates. That branch inherits the score; others get less."""
        lattice, (edges, costs, low, high) = self.lattice, deviations
        min_cost = costs.item(low)
        max_cost = costs.item(high)
        cost = min_cost - math.log1p(
            self.random.random() * math.expm1(min_cost - max_cost)
        )
        step = (
            int(costs.searchsorted(min(cost, math.nextafter(max_cost, 0)), "right")) - 1
        )
        self._add_detours(_DeviationRange(edges, costs, low, step), score)
        self._add_detours(_DeviationRange(edges, costs, step + 1, high), score)
        position = self.start + sum(lattice.steps[edges[:step]].tolist())
        node = lattice.nodes.item(position)
        out_edges = range(
            lattice.first_edges.item(node), lattice.first_edges.item(node + 1)
        )
        alternatives = {
            edge: lattice.log_probs.item(edge) - costs.item(step)
            for edge in out_edges
            if edge != edges.item(step)
        }
        best_edge = max(alternatives, key=lambda edge: self._gumbel(alternatives[edge]))
        for edge, log_prob in alternatives.items():
            branch_score = (
                score if edge == best_edge else self._gumbel(log_prob, below=score)
            )
            self._add(
                _Branch(edges, step, (edge,), position + lattice.steps.item(edge)),
                branch_score,
            )

    def _add_detours(self, deviations: _DeviationRange, below: float) -> None:
        min_cost = deviations.costs.item(deviations.low)
        max_cost = deviations.costs.item(deviations.high)
        if min_cost < max_cost:
            self._add(
                deviations,
                self._gumbel(
                    math.log(-math.expm1(min_cost - max_cost)) - min_cost, below
                ),
            )

    def _add(self, paths: _Branch | _DeviationRange, score: float) -> None:
        heapq.heappush(self.agenda, (-score, next(self.arrivals), paths))

    def _take(self) -> tuple[_Branch | _DeviationRange, float]:
        neg_score, _, paths = heapq.heappop(self.agenda)
        return paths, -neg_score

    def _gumbel(self, location: float, below: float = math.inf) -> float:
        """Sample from a Gumbel distribution truncated to values less than ``below``."""
        untruncated = location - math.log(
            -math.log((self.random.getrandbits(52) + 0.5) * 2.0**-52)
        )
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))


def _sample_batch(
    piece_index: PieceIndex, batch: pa.RecordBatch, samples: int
) -> pa.RecordBatch:
    """Run the searches for a batch in lockstep so that path sampling is vectorized across texts."""
    lattice = Lattice(piece_index, batch["text"])
    searches = [
        _SegmentationSearch(lattice, text_index, seed)
        for text_index, seed in enumerate(batch["seed"].to_pylist())
    ]
    for _ in range(samples):
        active = {
            text_index: search
            for text_index, search in enumerate(searches)
            if search.best_value() > -math.inf
        }
        starts = np.array([search.best_place() for search in active.values()], np.int64)
        seeds = np.array(
            [search.random.getrandbits(64) for search in active.values()], np.uint64
        )
        for search, suffix in zip(
            active.values(),
            lattice.sample(np.fromiter(active, np.int64), starts, seeds),
        ):
            search.draw(suffix)
    rows = [
        (
            text_index,
            sample_index,
            edges,
            log_prob,
            _log_inclusion_probability(log_prob - search.best_value()),
        )
        for text_index, search in enumerate(searches)
        for sample_index, (edges, log_prob) in enumerate(search.drawn)
    ]
    text_indices, sample_indices, paths, log_probs, log_inclusions = map(
        list, zip(*rows)
    )
    piece_counts = np.array([len(edges) for edges in paths])
    ids = pa.ListArray.from_arrays(
        sizes_to_offsets(piece_counts).astype(np.int32),
        lattice.pieces[np.concatenate(paths)],
    )
    original_texts = (
        batch["text"].fill_null("").take(text_indices).cast(pa.large_binary())
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(text_indices),
            "sample": np.array(sample_indices, np.int32),
            "ids": ids,
            "n_pieces": piece_counts,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(piece_index.spell(ids), original_texts),
        }
    )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel variate exceeds the best unsampled score, ``margin`` below its location."""
    return margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36))))
