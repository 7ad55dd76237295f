import random

import pytest
import xxhash
from pyspark.sql import functions as F

from signalframe.llm import simhash as simhash_module
from signalframe.llm.components import connected_components
from signalframe.llm.queries import near_duplicate_groups
from signalframe.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_groups,
)
from signalframe.session import default_options
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    make_random_text,
    split_into_words,
)


def fingerprint(text: str | None) -> int:
    words = split_into_words(text, lower=True)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    )


@pytest.mark.parametrize(
    "distance, cell_bits",
    [(0, 16), (1, 16), (2, 16), (3, 16), (4, 16), (4, 27), (5, 16)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, cell_bits
):
    monkeypatch.setattr(simhash_module, "MIN_CELL_BITS", cell_bits)
    rng, values = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        bits = rng.sample(range(64), 14)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
            for _ in range(6)
        }
    values = [value - 2**63 for value in values]
    with default_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = find_hamming_edges(
            spark.createDataFrame(values, "bigint").toDF("fingerprint"), distance
        ).collect()
    close_pairs = [
        (a, b) for a in values for b in values if hamming_distance(a, b) <= distance
    ]
    assert all(hamming_distance(*edge) <= distance for edge in edges)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 1000))]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(spark.createDataFrame(edges * 2, "a bigint, b bigint"))
    assert collect_sorted_tuples(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_edge_case_and_near_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b C d\ne",
        make_random_text(30_000, 9),
        *(make_random_text(900 + 3 * n, 1) for n in range(25)),
    ]
    groups = collect_sorted_tuples(simhash_groups(documents(spark, texts)))
    assert groups == expected_groups(dict(enumerate(texts)))
    assert len({row[2] for row in groups}) < len({row[1] for row in groups})


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        ["same", "same", "SAME", "same", "other", "lone", None, ""],
        [4, 4, 7, None, 7, None, 9, 8],
    )
    docs = docs.withColumns(
        {name: F.lit("kept") for name in ("member", "copy", "fingerprint")}
    )
    expected = [(None, "lone"), (4, "same"), (7, "other"), (8, "")]
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == [
        (*row, "kept", "kept", "kept") for row in expected
    ]
    components = [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (7, 4),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert (
        collect_sorted_tuples(simhash_groups(docs), "doc_id", "component_id")
        == components
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, without_broadcasts):
    plan = get_executed_plan(
        drop_near_duplicates(documents(spark, ["same", "same", "other"]))
    )
    assert plan.partition("Scan ExistingRDD")[0].count("Exchange") == 1


def test_query_matches_brute_force(spark, corpus_dir, sample_texts):
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, corpus_dir)
    ) == expected_groups(sample_texts)
