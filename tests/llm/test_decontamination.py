import random

import pytest
from pyspark.sql import functions as F

from signalframe.llm import decontamination
from signalframe.llm.decontamination import drop_contaminated, find_benchmark_matches
from signalframe.llm.queries import benchmark_matches
from signalframe.llm.queries_sql import BENCHMARK_MATCHES
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).toDF("item_id", "text")


def shingles(text: str, width: int) -> set:
    words = text.split()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize(
    "threshold, filter_bits", [(0.8, 29), (0.5, 29), (1.0, 29), (0.8, 15)]
)
def test_finds_same_pairs_as_brute_force(spark, monkeypatch, threshold, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(5)
    items = [
        make_random_text(size, 100 + size)
        for size in (2, 4, 5, 6, 9, 14, 19, 20, 33, 70, 150, 400)
    ]
    texts = []
    for seed in range(150):
        leaked_words = [
            word for word in rng.choice(items).split() if rng.random() > 0.04
        ]
        leaked_words.insert(
            rng.randrange(len(leaked_words) + 1),
            make_random_text(rng.choice([0, 0, 500]), 1000 + seed),
        )
        texts.append(
            " ".join(
                [
                    make_random_text(rng.choice([0, 30, 3000]), 2000 + seed),
                    *leaked_words,
                    make_random_text(seed % 3, seed),
                ]
            )
        )
    expected = []
    for item_id, item in enumerate(items):
        width = min(len(item.split()), 5)
        item_shingles = shingles(item, width)
        for doc_id, text in enumerate(texts):
            if (n_shared := len(item_shingles & shingles(text, width))) / len(
                item_shingles
            ) >= threshold:
                expected.append((doc_id, item_id, len(item_shingles), n_shared))
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items), threshold
    )
    assert len(expected) > 30
    assert collect_sorted_tuples(
        matches, "doc_id", "item_id", "n_shingles", "n_shared"
    ) == sorted(expected)


def test_handles_edge_case_inputs(spark):
    question = "Which of these six words comes last?"
    items = benchmark(
        spark,
        [question, question, None, "", "?!", "never seen anywhere"],
        [None, None, 1, 2, 3, 4],
    )
    leak = f"{make_random_text(300_000, 1)} WHICH of these, six words\ncomes last"
    texts = [leak, leak, question, "clean", *EDGE_CASE_TEXTS]
    ids = [1, 1, None, 1, None, *range(2, len(EDGE_CASE_TEXTS) + 1)]
    docs = documents(spark, texts, ids).withColumns(
        {"document": F.lit("kept"), "hashes": F.lit(0)}
    )
    assert collect_sorted_tuples(find_benchmark_matches(docs, items)) == [
        (None, None, 3, 3, 1.0),
        (1, None, 3, 3, 1.0),
    ]
    assert_same_rows(
        drop_contaminated(docs, items),
        docs.filter(~F.col("text").contains("six").eqNullSafe(True)),
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b c d e f"])
    items = benchmark(spark, ["a b c d e"])
    assert find_benchmark_matches(documents(spark, []), items).collect() == []
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 1


def test_query_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(BENCHMARK_MATCHES).to_arrow_table()
    assert len(expected)
    assert_same_rows(benchmark_matches(spark, corpus_dir), expected)
