import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalframe.llm.queries import toxicity_scores
from signalframe.llm.segments import maximal_segments
from signalframe.llm.toxicity import train_toxicity, with_toxicity
from signalframe.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, make_random_text

# Nonsense words used as synthetic insults in these tests.
INSULTS = ["grobble", "snarf", "blurg", "zonk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b, total),
            *reference_maximal_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


@given(st.lists(st.integers(-5, 5), max_size=24))
def test_maximal_segments_match_recursive_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        make_random_text(80, seed)
        + f" {INSULTS[seed % 4]} {make_random_text(9, -seed)}" * (seed % 5 == 0)
        for seed in range(600)
    ]
    return documents(spark, texts), spark.createDataFrame(
        [(seed, int(seed % 5 == 0)) for seed in range(600)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_reports_offsets_of_all_toxic_passages_in_long_text(spark, model):
    text = f"é😀 {make_random_text(20_000, 1000)} Grobble, w1 snarf! {make_random_text(20_000, 1001)} zonk zonk BLURG"
    toxic, clean = collect_by_id(
        with_toxicity(documents(spark, [text, make_random_text(40_000, 1002)]), model)
    ).values()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        "Grobble, w1 snarf",
        "zonk zonk BLURG",
    ]
    assert (toxic.predicted, clean.predicted, clean.passages) == (1, 0, [])


def test_classifies_unseen_texts_accurately(spark, model):
    texts = [
        make_random_text(100, seed) + " snarf" * (seed % 2)
        for seed in range(2000, 2200)
    ]
    rows = collect_by_id(with_toxicity(documents(spark, texts), model))
    assert (
        np.mean([row.predicted == doc_id % 2 for doc_id, row in rows.items()]) >= 0.98
    )


def test_handles_edge_case_inputs(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, None], [None, *range(len(EDGE_CASE_TEXTS) - 1), None]
    )
    docs = docs.withColumns(
        {name: F.lit("kept") for name in ("score", "n_tokens", "fields", "toxic")}
    )
    rows = with_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    assert all(
        0 <= row.score < 0.05 and row.predicted == 0 and row.fields == "kept"
        for row in rows
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1)], [(0, 1), (0, 0)]]
)
def test_predicts_non_toxic_when_labels_lack_a_class(spark, training, labels):
    docs = training[0].withColumn("toxic", F.lit(1))
    scored = with_toxicity(
        docs, train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert scored.select("score", "predicted").distinct().collect() == [(0.0, 0)]


def test_model_trained_on_sampled_labels_detects_toxicity(spark, training):
    scored = with_toxicity(
        documents(spark, ["w1 zonk w2 snarf", "w1 w2"]),
        train_toxicity(*training, max_labels=300),
    )
    assert [row.predicted for row in scored.collect()] == [1, 0]


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, sample_root):
    dataset_dir = f"{sample_root}/sf0.1"
    labels = pq.read_table(table_path(dataset_dir, "labels")).to_pandas()
    scores = toxicity_scores(spark, dataset_dir).drop("passages").toPandas()
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    holdout = scores[scores.held_out].merge(labels, on="doc_id")
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.85
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.015
