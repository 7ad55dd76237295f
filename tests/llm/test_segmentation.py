import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from signalframe.llm.lattice import Lattice, PieceIndex, PieceVocabulary
from signalframe.llm.queries import PIECE_MODEL, sampled_segmentations
from signalframe.llm.segmentation import decode_pieces, sample_segmentations
from signalframe.llm.tables import tokenizer_path
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text

WEIGHTS = {
    "a": -1.0,
    "b": -1.5,
    "c": -1.0,
    " ": -0.5,
    "ab": -2.0,
    "ba": -3.0,
    "aba": -3.5,
    " a": -1.0,
    "cc": -2.5,
}
TOY_VOCABULARY = PieceVocabulary(
    [*(piece.encode() for piece in WEIGHTS), *(bytes([value]) for value in range(256))],
    np.array([*WEIGHTS.values(), *[-9.0] * 256]),
    np.arange(256) + len(WEIGHTS),
    prefix="",
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def all_segmentations(text: str) -> dict[tuple, float]:
    """Return the probability of every segmentation of ``text`` into the pieces in ``WEIGHTS``."""

    def enumerate_paths(suffix: str) -> list[tuple]:
        prefix_matches = [
            (piece_id, piece)
            for piece_id, piece in enumerate(WEIGHTS)
            if suffix.startswith(piece)
        ]
        return [((), 1.0)] * (not suffix) + [
            ((piece_id, *ids), weight * math.exp(WEIGHTS[piece]))
            for piece_id, piece in prefix_matches
            for ids, weight in enumerate_paths(suffix[len(piece) :])
        ]

    path_weights = dict(enumerate_paths(text))
    return {
        ids: weight / sum(path_weights.values()) for ids, weight in path_weights.items()
    }


def test_requesting_excess_samples_returns_each_segmentation_once(spark):
    expected = all_segmentations("ababa accc")
    rows = sample_segmentations(
        documents(spark, ["ababa accc"]), TOY_VOCABULARY, samples=len(expected) + 5
    ).collect()
    assert [row.sample for row in rows] == list(range(len(expected)))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark):
    probs = all_segmentations("caba a")
    n_rows = 40_000
    docs = spark.range(n_rows).select(
        F.col("id").alias("doc_id"), F.lit("caba a").alias("text")
    )
    rows = (
        sample_segmentations(docs, TOY_VOCABULARY, samples=3)
        .toPandas()
        .sort_values(["doc_id", "sample"])
    )
    samples = list(map(tuple, rows.ids))
    triple_counts = Counter(zip(samples[::3], samples[1::3], samples[2::3]))
    chi_square = 0
    for triple in permutations(probs, 3):
        p1, p2, p3 = map(probs.get, triple)
        expected = n_rows * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
        chi_square += (triple_counts.pop(triple, 0) - expected) ** 2 / expected
    assert not triple_counts and chi_square < 1.3 * math.perm(len(probs), 3)
    estimates = (
        np.exp(rows.log_prob - rows.log_inclusion).groupby(rows.ids.map(tuple)).sum()
        / n_rows
    )
    assert estimates.to_dict() == pytest.approx(probs, rel=0.05)


def test_edge_case_texts_round_trip_with_decode_pieces_and_sentencepiece(
    spark, vocabulary, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "tab\there\r\n      indented",
        make_random_text(400_000, 1),
    ]
    sampled = sample_segmentations(
        documents(spark, texts).withColumn("seed", F.lit("other")), vocabulary
    )
    rows = (
        sampled.withColumn("decoded", decode_pieces("ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        assert (
            row["round_trip"]
            and row["n_pieces"] == len(row["ids"])
            and row["log_inclusion"] <= 0
        )
        assert (
            row["decoded"]
            == processor.decode(row["ids"])
            == (texts[row["doc_id"]] or "")
        )
    assert len({(row["doc_id"], tuple(row["ids"])) for row in rows}) == len(rows)
    assert [(row["ids"], row["log_prob"]) for row in rows if row["doc_id"] < 2] == [
        ([], 0.0)
    ] * 2


def test_samples_depend_only_on_seed_key_and_text(spark, vocabulary):
    docs = documents(
        spark,
        ["Segmentations differ between rows."] * 4 + [make_random_text(50, 1), None],
        [1, 1, 2, None, 3, 4],
    )
    baseline = collect_sorted_tuples(sample_segmentations(docs.coalesce(1), vocabulary))
    assert baseline == collect_sorted_tuples(
        sample_segmentations(docs.repartition(5), vocabulary)
    )
    assert baseline != collect_sorted_tuples(
        sample_segmentations(docs, vocabulary, seed=1)
    )
    duplicates = [row for row in baseline if row[0] == 1]
    assert len(duplicates) == 6 and duplicates[::2] == duplicates[1::2]
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(
    spark, vocabulary, processor
):
    id_lists = [
        processor.encode("  Straße\n日本 😀", add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 99_999],
        [3 + 0xFF],
    ]
    decoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(decode_pieces("ids", vocabulary))
    assert [row[0] for row in decoded.collect()] == [
        "  Straße\n日本 😀",
        None,
        "",
        "",
        "�",
    ]


def test_query_encodes_every_document(spark, corpus_dir, sample_texts, processor):
    rows = sampled_segmentations(spark, corpus_dir).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == set(sample_texts)
    assert all(
        processor.decode(row["ids"]) == sample_texts[row["doc_id"]] for row in rows
    )


def test_long_span_samples_are_independent_of_traversal_strategy(
    vocabulary, monkeypatch
):
    texts = pa.array(
        [*EDGE_CASE_TEXTS, " " * 3000, "thereisnospacehere" * 200 + " é" + "=" * 900]
    )
    lattice = Lattice(PieceIndex(vocabulary), texts)
    indices = np.arange(len(texts))
    paths = []
    for steps in (0, 3, 10_000):
        monkeypatch.setattr("signalframe.llm.lattice.STEPS_SIDE_BY_SIDE", steps)
        paths.append(
            [
                path.tolist()
                for path in lattice.sample(
                    indices, lattice.text_starts, indices.view(np.uint64)
                )
            ]
        )
    assert paths[0] == paths[1] == paths[2]
