"""Toxic passage detection using maximal-scoring segments of token log-odds and extreme-value statistics.

A token's score is its log-likelihood ratio between toxic and clean documents, smoothed with Dirichlet priors, minus a
penalty that gives ordinary text a negative expected score. In ``n`` tokens of clean text, the number of segments
scoring at least ``S`` is then Poisson with mean ``rate * n * exp(-decay * S)`` (Karlin and Altschul, 1990). That mean
is the segment's e-value. A document's evidence is the sum of ``log(significance / e_value)`` over its significant
segments, and a logistic curve fitted on the labelled documents maps evidence to a probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import sizes_to_group_ids
from signalframe.llm.count_tables import BLOCK_SCHEMA, CountTable, run
from signalframe.llm.frames import (
    map_texts,
    slice_batches,
    estimate_vocabulary_shards,
    with_struct_fields,
)
from signalframe.llm.segments import maximal_segments
from signalframe.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    code_point_start_mask,
)
from signalframe.models.logistic import Logistic
from signalframe.session import materialize, new_scratch_path

# Reserved key that stores the per-class totals in the token count table.
TOTALS_KEY = 0

SEGMENT_SCHEMA = "n_tokens bigint, passages array<struct<start: bigint, end: bigint, log_odds: double>>"
_SEGMENT_LIST_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class document frequencies, the null distribution of segment scores, and the logistic calibration."""

    counts: CountTable
    prior: float
    penalty: float
    significance: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def segmenter(self) -> Callable[..., pa.Array]:
        """Return a function that maps texts to structs matching :data:`SEGMENT_SCHEMA`.

        If the function is also passed the texts' training ``labels``, it scores each text with leave-one-out counts.
        """
        lookup_counts = self.counts.reader()
        totals = lookup_counts([np.array([TOTALS_KEY], np.uint64)]) + 1
        # Scale each class's prior by its size so that unseen tokens favour neither class.
        priors = self.prior * totals / totals[1]

        def compute_log_odds(counts: np.ndarray) -> np.ndarray:
            clean, toxic = np.log1p(counts / priors)
            return toxic - clean - self.penalty

        def segment(texts: pa.Array, labels: np.ndarray | None = None) -> pa.Array:
            words = _tokenize(texts)
            hashes, indices = words.vocabulary()
            counts = lookup_counts([hashes])
            if labels is None:
                scores = compute_log_odds(counts)[indices]
            else:
                scores = compute_log_odds(
                    counts.take(indices, 1)
                    - np.repeat([1 - labels, labels], words.counts, axis=1)
                )
            passages = [[] for _ in range(len(texts))]
            for text_index in np.unique(sizes_to_group_ids(words.counts)[scores > 0]):
                passages[text_index] = _find_passages(words, scores, text_index)
            fields = {
                "n_tokens": words.counts,
                "passages": pa.array(passages, _SEGMENT_LIST_TYPE),
            }
            return pa.record_batch(fields).to_struct_array()

        return segment

    def log_e_value(self, log_odds: Column) -> Column:
        """Return the log of the expected number of segments scoring at least ``log_odds`` in ``n_tokens`` of clean text."""
        return F.log(self.rate * F.col("n_tokens")) - self.decay * log_odds

    def evidence(self) -> Column:
        """Sum ``log(significance / e_value)`` over the significant ``passages``."""

        def add_evidence(acc: Column, log_odds: Column) -> Column:
            return acc + F.greatest(
                math.log(self.significance) - self.log_e_value(log_odds), F.lit(0.0)
            )

        return F.aggregate("passages.log_odds", F.lit(0.0), add_evidence)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 0.5,
    penalty: float = 1.2,
    significance: float = 0.1,
    max_labels: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Null labels are ignored, and conflicting labels resolve to toxic. If more than ``max_labels`` ids are labelled, a
    deterministic sample of at most that many is used, which bounds the size of the broadcast join. ``prior`` is the
    toxic class's pseudo-count per token; with the default ``penalty`` a token must appear in two toxic documents to
    get a positive score. A segment is reported as a passage and counts as evidence if its e-value is below
    ``significance``. If either class has no examples, the model scores every text 0.
    """
    spark = docs.sparkSession
    sampled_labels = F.broadcast(_sample_labels(labels, max_labels))
    examples = materialize(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )
    scratch_path = new_scratch_path(spark, "toxicity")
    table = CountTable.create(
        spark,
        scratch_path,
        estimate_vocabulary_shards(examples),
        key_width=1,
        count_width=2,
    )
    blocks = examples.mapInArrow(
        lambda batches: table.blocks(_class_counts(batches)), BLOCK_SCHEMA
    )
    run(
        table.reduce(
            blocks,
            lambda shard, hashes, records: table.write_shard(
                shard, hashes, records[1:]
            ),
        )
    )
    table.share(spark)
    return _calibrate(ToxicityModel(table, prior, penalty, significance), examples)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add each text's toxicity probability as ``score``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    ``passages`` lists every segment with a significant e-value, from left to right, with offsets in code points.
    ``n_tokens`` and ``evidence`` are added too. Results depend only on the text; a text with no tokens has no evidence.
    """

    def with_e_value(passage: Column) -> Column:
        return passage.withField(
            "e_value", F.exp(model.log_e_value(passage["log_odds"]))
        )

    scored = with_struct_fields(
        docs, map_texts("text", model.segmenter, SEGMENT_SCHEMA)
    ).withColumn("evidence", model.evidence())
    significant = F.filter(
        F.transform("passages", with_e_value),
        lambda passage: passage["e_value"] < model.significance,
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.log1p("evidence")))
    scored = scored.withColumns({"passages": significant, "score": score})
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, lower=True, separators=WHITESPACE_AND_PUNCTUATION)


def _find_passages(
    words: TokenizedTexts, scores: np.ndarray, text_index: int
) -> list[tuple[int, int, float]]:
    """Return the maximal segments of one text, with token positions converted to code point offsets."""
    token_slice = slice(words.offsets[text_index], words.offsets[text_index + 1])
    starts, ends, segment_scores = map(
        np.array, zip(*maximal_segments(scores[token_slice]))
    )
    byte_start, byte_end = words.text_starts[text_index : text_index + 2]
    code_point_starts = byte_start + np.flatnonzero(
        code_point_start_mask(words.data[byte_start:byte_end])
    )
    spans = np.searchsorted(
        code_point_starts,
        [words.starts[token_slice][starts], words.ends[token_slice][ends - 1]],
    )
    return list(zip(*spans.tolist(), segment_scores.tolist()))


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    n_labels = valid_labels.count()
    if n_labels <= max_labels:
        return valid_labels
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_labels))
    return (
        valid_labels.filter(hash_bucket < max_labels)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_labels)
    )


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield records of token hash and clean and toxic document frequencies. A token counts once per text."""
    for batch in slice_batches(batches):
        words = _tokenize(batch["text"])
        hashes, indices = words.vocabulary()
        text_indices, terms, _ = words.frequencies(indices)
        labels = batch["toxic"].to_numpy()[text_indices]
        counts = np.array(
            [
                np.bincount(terms[labels == label], minlength=len(hashes))
                for label in (0, 1)
            ],
            np.uint64,
        )
        yield np.vstack([hashes, counts])
        yield np.array([TOTALS_KEY, *counts.sum(axis=1)], np.uint64)[:, None]


def _calibrate(base_model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the null distribution of segment scores and the logistic curve, using leave-one-out scoring."""

    def segment_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment = base_model.segmenter()
        for batch in slice_batches(batches):
            segment_batch = pa.RecordBatch.from_struct_array(
                segment(batch["text"], batch["toxic"].to_numpy())
            )
            yield segment_batch.append_column("toxic", batch["toxic"])

    segments = materialize(
        examples.mapInArrow(segment_leave_one_out, f"{SEGMENT_SCHEMA}, toxic int")
    )
    doc_stats = [
        F.col("n_tokens"),
        F.size("passages"),
        F.aggregate("passages.log_odds", F.lit(0.0), lambda acc, x: acc + x),
    ]
    # Sum integer thousandths so the result is independent of row order. Add-one smoothing keeps the fit finite.
    smoothed_sums = [
        F.coalesce(F.sum(F.floor(1000.0 * value)), F.lit(0)) / 1000 + 1
        for value in doc_stats
    ]
    n_tokens, n_segments, total_score = (
        segments.filter(F.col("toxic") == 0).select(*smoothed_sums).first()
    )
    model = replace(
        base_model, rate=n_segments / n_tokens, decay=n_segments / total_score
    )
    # Log-scale binning collects at most a few thousand rows, regardless of the number and length of the examples.
    histogram = (
        segments.groupBy(F.round(F.log1p(model.evidence()), 2), "toxic")
        .count()
        .collect()
    )
    if len({row["toxic"] for row in histogram}) < 2:
        return model
    intercept, slope = _fit_logistic_curve(*np.array(sorted(histogram), float).T)
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic_curve(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic curve's intercept and slope. Weak regularization keeps them finite for separable classes."""
    class_counts = np.stack(
        [counts * (1 - labels), np.zeros_like(counts), counts * labels], axis=1
    )
    clean, toxic = Logistic(C=10.0).fit(inputs[:, None], class_counts)[:, 1:]
    return (toxic - clean).tolist()
