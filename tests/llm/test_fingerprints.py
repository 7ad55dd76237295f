from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm import fingerprints
from signalframe.llm.arrays import mix64
from signalframe.llm.fingerprints import (
    fingerprint_similarity,
    weighted_signatures,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    make_random_text,
    split_into_words,
)


@pytest.mark.parametrize(
    "one, other",
    [
        ([1.0], [4.0]),
        ([0.2, 3.5, 9.0], [0.7, 3.5, 1.0]),
        ([1e-3, 1e3], [1e3, 1e3]),
        ([1, 2, 3, 4, 5], [5, 4, 3, 2, 1]),
    ],
)
def test_collision_rate_matches_weighted_jaccard_similarity(one, other):
    terms = np.arange(len(one))
    bag_entries = np.repeat([0, 1], len(one)), np.tile(terms, 2), np.array(one + other)
    signatures = weighted_signatures(
        mix64(terms.view(np.uint64)), *bag_entries, n_bags=2, samples=8000, seed=3
    )
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.02)


def test_fingerprint_similarity_estimates_word_count_similarity(spark):
    texts = [make_random_text(400, 0, 60)] + [
        make_random_text(400 - n_replaced, 0, 60)
        + " "
        + make_random_text(n_replaced, n_replaced, 900)
        for n_replaced in (20, 150, 380)
    ]
    rows_by_id = collect_by_id(with_fingerprints(documents(spark, texts), samples=2048))
    rows = [
        (rows_by_id[0].fingerprint, row.fingerprint, doc_id)
        for doc_id, row in rows_by_id.items()
    ]
    pairs = spark.createDataFrame(rows, "a string, b string, n int")
    bags = [Counter(split_into_words(text)) for text in texts]
    for doc_id, estimate in pairs.select(
        "n", fingerprint_similarity("a", "b")
    ).collect():
        assert estimate == pytest.approx(
            (bags[0] & bags[doc_id]).total() / (bags[0] | bags[doc_id]).total(),
            abs=0.04,
        )


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(200_000, 1), make_random_text(50, 2)]
    repartitioned = collect_by_id(
        with_fingerprints(documents(spark, texts).repartition(7))
    )
    coalesced = collect_by_id(
        with_fingerprints(documents(spark, [*texts, *texts]).coalesce(1))
    )
    assert all(
        row.fingerprint == repartitioned[doc_id % len(texts)].fingerprint
        for doc_id, row in coalesced.items()
    )
    assert [repartitioned[doc_id].fingerprint for doc_id in range(3)] == [
        "0" * 1024
    ] * 3
    assert len({row.fingerprint for row in repartitioned.values()}) == len(texts) - 2


def test_tie_breaking_is_independent_of_vocabulary_order(monkeypatch):
    monkeypatch.setattr(
        fingerprints, "_variates", lambda hashes: [np.ones(len(hashes), np.float32)] * 3
    )
    hashes = mix64(np.arange(5, dtype=np.uint64))
    bag_entries = (np.zeros(5, int), np.arange(5), np.ones(5))
    forward, reverse = (
        weighted_signatures(order, *bag_entries, 1, 4, 0)
        for order in (hashes, hashes[::-1])
    )
    assert forward.tolist() == reverse.tolist()


def test_handles_edge_case_inputs(spark):
    docs = documents(spark, ["a b", "a b", "A B"], [1, 1, None]).withColumns(
        {"fingerprint": F.lit(1), "n": F.lit(2)}
    )
    result = with_fingerprints(docs)
    assert result.columns == docs.columns and "Exchange" not in get_executed_plan(
        result
    )
    assert (
        result.count() == 3
        and result.select("fingerprint", "n").distinct().count() == 1
    )
    assert (
        with_fingerprints(docs, seed=1).first().fingerprint
        != result.first().fingerprint
    )
    assert with_fingerprints(documents(spark, [])).collect() == []
