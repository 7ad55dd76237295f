import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalframe.llm.queries import RANK_FILE, sentence_token_counts
from signalframe.llm.tables import tokenizer_path
from signalframe.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_by_field,
    count_by_section,
    count_by_span,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text

SPANS_SCHEMA = "doc_id bigint, text string, spans array<struct<label: string, low: int, high: int>>"


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_path(RANK_FILE)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that gets token character offsets from a reference tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def counted(tokens: list[tuple], start: int, end: int, rule: str) -> tuple:
    overlap_ratios = [
        max(min(high, end) - max(low, start), 0) / (high - low) for low, high in tokens
    ]
    counts_by_rule = {
        "first": sum(start <= low < end for low, _ in tokens),
        "last": sum(start < high <= end for _, high in tokens),
        "proportional": sum(overlap_ratios),
    }
    return (
        pytest.approx(counts_by_rule[rule]),
        sum(0 < ratio < 1 for ratio in overlap_ratios),
        len(tokens),
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_span_counts_match_brute_force(spark, ranks, offsets, rule):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Überraschung für 日本の皆さん, it's 12345!\n\n  done  ",
        make_random_text(3000, 1),
    ]
    rows = [
        (
            doc_id,
            text,
            [
                ("x", *sorted(rng.choices(range(len(text or "") + 1), k=2)))
                for _ in range(25)
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    actual = count_by_span(
        spark.createDataFrame(rows, SPANS_SCHEMA).coalesce(2), "spans", ranks, rule
    ).collect()
    assert len(actual) == 25 * len(texts)
    for row in actual:
        _, text, spans = rows[row.doc_id]
        assert (row.name, row.start, row.end) == spans[row.part]
        assert (row.n_tokens, row.n_crossing, row.doc_tokens) == counted(
            offsets(text), row.start, row.end, rule
        )


def test_token_spanning_two_fields_follows_attribution_rule(spark, ranks):
    # " world" is a single token whose leading space belongs to the title.
    docs = spark.createDataFrame(
        [(7, "Hello", "world", 0)], "doc_id int, title string, text string, spans int"
    )
    for rule, expected in {
        "first": [2, 0],
        "last": [1, 1],
        "proportional": [7 / 6, 5 / 6],
    }.items():
        actual = count_by_field(docs, ["title", "text"], ranks, " ", rule).collect()
        assert [row.name for row in actual] == ["title", "text"]
        assert [row.n_tokens for row in actual] == pytest.approx(expected)


def test_handles_edge_case_inputs(spark, ranks):
    rows = [
        (1, "a b", None),
        (2, "a b", []),
        (None, "a b", [None, ("wide", -4, 99), ("reversed", 2, 1)]),
    ]
    actual = count_by_span(spark.createDataFrame(rows, SPANS_SCHEMA), "spans", ranks)
    assert collect_sorted_tuples(actual, "part", "start", "end", "n_tokens") == [
        (0, 0, 3, 2),
        (1, 0, 3, 2),
        (2, 2, 2, 0),
    ]
    docs = documents(spark, [None, "", "A. B", "A. B"], [1, 2, 3, 3]).withColumn(
        "start", F.lit("other")
    )
    sections = collect_sorted_tuples(
        count_by_section(docs, ranks), "doc_id", "end", "n_tokens"
    )
    assert sections == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 2),
        (3, 3, 2),
        (3, 4, 1),
        (3, 4, 1),
    ]
    assert count_by_section(documents(spark, []), ranks).collect() == []
    assert (
        count_by_section(documents(spark, ["So it goes. " * 200_000]), ranks).count()
        == 200_000
    )


def test_whitespace_run_counts_match_reference_tokenizer(spark, ranks, offsets):
    sizes = (255, 256, 257, 258, 512, 513)
    texts = [
        f"a{char * size}{suffix}"
        for char in " \n\u00a0"
        for size in sizes
        for suffix in ("", "b")
    ]
    totals = (
        count_by_section(documents(spark, texts).coalesce(1), ranks)
        .select("doc_id", "doc_tokens")
        .distinct()
    )
    assert collect_sorted_tuples(totals) == [
        (doc_id, len(offsets(text))) for doc_id, text in enumerate(texts)
    ]


def test_counts_runs_of_over_a_million_identical_characters(spark, ranks):
    # The vocabulary has tokens for two line feeds and for eight x's, but none for two spaces.
    docs = documents(spark, [" " * 1_200_000 + "a", "\n" * 1_200_000, "x" * 1_200_000])
    assert collect_sorted_tuples(
        count_by_section(docs, ranks), "doc_id", "n_tokens"
    ) == [(0, 1_200_000), (1, 600_000), (2, 150_000)]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, ranks):
    # The invalid UTF-8 byte is intentional.
    corrupt_docs = spark.sql(
        "SELECT 0L AS doc_id, concat('So ', string(x'80'), '. It goes.') AS text"
    )
    sanitized_docs = documents(spark, ["So \ufffd. It goes."])
    assert (
        count_by_section(corrupt_docs, ranks).collect()
        == count_by_section(sanitized_docs, ranks).collect()
    )


def test_sentence_token_counts_sum_to_document_totals(
    spark, corpus_dir, sample_texts, offsets
):
    sentences = sentence_token_counts(spark, corpus_dir)
    totals = sentences.groupBy("doc_id").agg(
        F.sum("n_tokens"), F.expr("sum(end - start)")
    )
    assert collect_sorted_tuples(totals) == sorted(
        (doc_id, len(offsets(text)), len(text)) for doc_id, text in sample_texts.items()
    )
