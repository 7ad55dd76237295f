import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalframe.llm.count_tables import BLOCK_SCHEMA, CountTable, run
from signalframe.llm.language_model import (
    KneserNeyModel,
    train_language_model,
    with_language_scores,
)
from signalframe.llm.queries import language_scores
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    split_into_words,
)


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model. Its begin and end tokens cannot collide with words."""

    def __init__(self, texts, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(successors.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in successors.values()
                ),
            )
            for context, successors in self.followers.items()
        }

    def grams(self, text) -> list[tuple]:
        tokens = (
            [" begin"] * (self.order - 1)
            + split_into_words(text, lower=True)
            + [" end"]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.totals:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text) -> tuple:
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), base_score, score), rel=1e-9
        )


def extract_scores(row) -> tuple:
    return row.n_tokens, row.n_known, row.base_score, row.score


@pytest.mark.parametrize("tail_bits", [32, 64])
def test_count_table_returns_sums_and_zero_for_missing_keys(spark, tmp_path, tail_bits):
    table = CountTable.create(
        spark, str(tmp_path / "a b"), 3, key_width=2, count_width=2, tail_bits=tail_bits
    )

    def generate_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().view(np.uint64)
            yield np.stack([ids % 1000 << 54, ids % 7, np.ones_like(ids), ids << 20])

    blocks = spark.range(70_000).mapInArrow(
        lambda batches: table.blocks(generate_records(batches)), BLOCK_SCHEMA
    )
    for _ in range(2):
        run(
            table.reduce(
                blocks,
                lambda shard, hashes, sums: table.write_shard(shard, hashes, sums[2:]),
            )
        )
    ids = np.arange(7000, dtype=np.uint64)
    counts, sums = table.reader()([ids % 1000 << 54, ids % 7])
    assert (counts == 10).all() and (sums == (10 * ids + 45 * 7000) << 20).all()
    assert not table.reader()([ids, ids + 7]).any()
    assert not table.map_shard(0)[1].flags.writeable


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(seed % 90, seed, 3000) for seed in range(200)),
        "w1 w2",
        "w1 w2",
    ]
    texts = [
        *train_texts[:30],
        *(make_random_text(60, seed, 9000) for seed in range(500, 520)),
        "never seen",
    ]
    model = train_language_model(documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert model.discounts == [
        pytest.approx(reference.discounts[length][1:]) for length in range(1, order + 1)
    ]
    for doc_id, row in collect_by_id(
        with_language_scores(documents(spark, texts), model)
    ).items():
        assert extract_scores(row) == reference.scores(texts[doc_id])
    for context in (("w1", "w2", "w1"), ("never", "seen", "w1"), (" begin",) * 3):
        probs = [
            reference.probability((*context, word)[-order:])
            for word in [*reference.words, " unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_saved_model_scores_very_long_text(spark, tmp_path):
    text = make_random_text(700_000, 1, 50)
    model = train_language_model(
        documents(spark, [text]), folder=str(tmp_path / "model")
    )
    assert KneserNeyModel.load(spark, str(tmp_path / "model")) == model
    (scores,) = model.scorer()(pa.array([text])).to_pylist()
    assert (
        scores["n_tokens"] == scores["n_known"] == model.n_tokens == 700_001
        and 10 < scores["perplexity"] < 30
    )


def test_handles_edge_case_inputs(spark):
    docs = documents(spark, ["a", "a", None], [1, 1, None]).withColumns(
        {"score": F.lit("x"), "fields": F.lit("kept")}
    )
    model = train_language_model(documents(spark, []))
    scored = with_language_scores(docs, model)
    assert (
        collect_sorted_tuples(scored, "n_tokens", "n_known", "score", "fields")
        == [(1, 0, 0.0, "kept")] + [(2, 0, 0.0, "kept")] * 2
    )
    assert with_language_scores(documents(spark, []), model).collect() == []


def test_query_fits_on_training_folds_and_scores_all_documents(
    spark, corpus_dir, sample_texts
):
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out], 3
    )
    rows = collect_by_id(language_scores(spark, corpus_dir))
    for doc_id, text in sample_texts.items():
        assert extract_scores(rows[doc_id]) == reference.scores(text)
        assert (rows[doc_id].held_out, rows[doc_id].train_tokens) == (
            doc_id in held_out,
            reference.words.total(),
        )
