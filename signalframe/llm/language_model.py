"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words followed by an end token. Training makes two passes over the texts.
The first counts tokens and assigns ids, giving frequent tokens low ids so that n-grams compress well. The second counts
the highest-order n-grams. Each lower order's continuation and context counts are then derived from the distinct n-grams
of the order above, in one additional shuffle. No n-grams are pruned. Scoring needs no shuffle: workers memory-map the
count tables and look up tokens locally.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from signalframe.llm.arrays import sizes_to_offsets, concat_ranges
from signalframe.llm.count_tables import BLOCK_SCHEMA, CountTable, run
from signalframe.llm.frames import (
    map_texts,
    slice_batches,
    estimate_vocabulary_shards,
    with_struct_fields,
)
from signalframe.llm.words import TokenizedTexts
from signalframe.session import new_scratch_path, get_task_count
from signalframe.sources.folders import write_text

END_HASH = 0
UNKNOWN, BEGIN, FIRST_WORD = 0, 1, 2
TOKENS_PER_SHARD = 600_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """Count tables and parameters of a trained model. ``grams`` and ``discounts`` have one entry per order, from 1 up.

    ``vocabulary`` maps a word hash to its count and token id. Highest-order n-grams map to their raw count. Lower-order
    n-grams map to their continuation count (the number of distinct preceding tokens) and four context statistics: the
    total count of the n-grams that extend them, and how many of those have a count of 1, 2 and 3+. ``root`` holds the
    same four statistics for the empty context.
    """

    vocabulary: CountTable
    grams: list[CountTable]
    discounts: list[list[float]]
    root: list[int]
    n_tokens: int
    n_distinct: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load a model saved to ``folder`` by :func:`train_language_model`."""
        metadata = json.loads(spark.read.text(f"{folder}/model.json").first().value)
        vocabulary, *ngram_tables = tables = [
            CountTable(**spec) for spec in (metadata["vocabulary"], *metadata["grams"])
        ]
        for table in tables:
            table.share(spark)
        return cls(**metadata | {"vocabulary": vocabulary, "grams": ngram_tables})

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that scores texts, producing structs that match :data:`SCORE_SCHEMA`."""
        vocabulary = self.vocabulary.reader(2)
        readers = [table.reader() for table in self.grams]
        base_log_total = math.log10(self.n_tokens + self.n_distinct + 1)

        def score_texts(texts: pa.Array) -> pa.Array:
            tokens = _TokenSequence(texts, vocabulary, len(readers))
            probs = np.full(len(tokens.places), 1 / (self.n_distinct + 1))
            context_stats = np.array(self.root)[:, None]
            for length, (lookup, discounts) in enumerate(
                zip(readers, self.discounts), 1
            ):
                if length == 1:
                    ngram_stats = lookup([tokens.numbers]).take(tokens.kinds, 1)
                else:
                    ngram_stats = lookup(tokens.grams(length))
                probs = _interpolate(
                    ngram_stats[0][tokens.places], context_stats, discounts, probs
                )
                context_stats = ngram_stats[1:].take(tokens.places - 1, 1)
            counts = tokens.counts[tokens.kinds[tokens.places]]
            starts = sizes_to_offsets(tokens.sizes)[:-1]
            text_log_probs = np.add.reduceat(np.log10(probs), starts)
            fields = {
                "n_tokens": tokens.sizes,
                "n_known": np.add.reduceat(np.minimum(counts, 1), starts),
                "base_score": np.add.reduceat(
                    np.log10(counts + 1) - base_log_total, starts
                ),
                "score": text_log_probs,
                "perplexity": 10 ** (-text_log_probs / tokens.sizes),
            }
            return pa.record_batch(fields).to_struct_array()

        return score_texts


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Train a model on all texts in ``docs`` and save it to a new ``folder`` (a scratch path by default).

    Duplicate rows are counted each time. A null or empty text contributes one end token. If ``docs`` is empty, the
    model contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_path(spark, "language-model")
    vocabulary = _count_words(texts, folder)
    word_stats = _count_of_counts(spark, [vocabulary])[0]
    n_shards = max(
        math.ceil(word_stats[0] / TOKENS_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )
    ngram_tables = [
        CountTable.create(
            spark,
            folder,
            n_shards,
            key_width=length,
            count_width=5 if length < order else 1,
            tail_bits=32,
        )
        for length in range(1, order + 1)
    ]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        lookup = vocabulary.reader(2)
        for batch in slice_batches(batches):
            tokens = _TokenSequence(batch["text"], lookup, order)
            yield np.stack(
                [*tokens.grams(order), np.ones(len(tokens.kinds), np.uint64)]
            ).take(tokens.places, 1)

    blocks = texts.mapInArrow(
        lambda batches: ngram_tables[-1].blocks(extract_ngrams(batches)), BLOCK_SCHEMA
    )
    for table, lower_table in reversed(list(zip(ngram_tables, [None, *ngram_tables]))):
        blocks = _write_ngram_table(blocks, table, lower_table)
    run(blocks)
    for table in ngram_tables:
        table.share(spark)
    histograms = _count_of_counts(spark, ngram_tables)
    total, n1, n2, *higher_bins = histograms[0]
    discounts = [estimate_discounts(*histogram[1:5]) for histogram in histograms]
    root = [total, n1, n2, sum(higher_bins)]
    model = KneserNeyModel(
        vocabulary, ngram_tables, discounts, root, word_stats[0], sum(word_stats[1:])
    )
    write_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def with_language_scores(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    ``n_tokens`` counts the words plus the end token, so it is 1 for a null or empty text. ``n_known`` counts the tokens
    seen in training. ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.
    """
    return with_struct_fields(docs, map_texts("text", model.scorer, SCORE_SCHEMA))


def estimate_discounts(*histogram: int) -> list[float]:
    """Estimate the three discounts for one order from the number of n-grams with a count of 1, 2, 3 and 4."""
    if not all(histogram):
        return list(FALLBACK_DISCOUNTS)
    scale = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else list(FALLBACK_DISCOUNTS)


class _TokenSequence:
    """A slice of texts as one token sequence, each text padded with ``order - 1`` begin tokens and one end token.

    ``kinds`` stores the sequence as indices into ``numbers`` (token ids) and ``counts`` (training counts). ``places``
    holds the positions of the tokens to predict, and ``sizes`` holds the number of those tokens in each text.
    """

    def __init__(self, texts: pa.Array, vocabulary: Callable, order: int):
        words = TokenizedTexts(texts, lower=True)
        hashes, indices = words.vocabulary()
        counts, token_ids = vocabulary([np.append(hashes, np.uint64(END_HASH))])
        self.counts = np.append(counts, 0)
        self.numbers = np.append(token_ids, BEGIN).astype(np.uint64)
        self.sizes = words.counts + 1
        starts = sizes_to_offsets(words.counts + order)[:-1] + order - 1
        self.places = concat_ranges(starts, self.sizes)
        self.kinds = np.full(len(words) + order * len(texts), len(hashes) + 1)
        self.kinds[concat_ranges(starts, words.counts)] = indices
        self.kinds[starts + words.counts] = len(hashes)

    def grams(self, length: int) -> list[np.ndarray]:
        """Return the n-gram ending at each position as ``length`` token id arrays, left-padded with begin tokens."""
        columns = [self.numbers[self.kinds]]
        while len(columns) < length:
            columns.insert(
                0,
                np.where(
                    columns[0] == BEGIN, columns[0], np.roll(columns[-1], len(columns))
                ),
            )
        return columns


def _count_words(texts: DataFrame, folder: str) -> CountTable:
    spark = texts.sparkSession
    table = CountTable.create(
        spark, folder, estimate_vocabulary_shards(texts), key_width=1, count_width=1
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            hashes, indices = TokenizedTexts(batch["text"], lower=True).vocabulary()
            yield np.stack([hashes, np.bincount(indices).astype(np.uint64)])
            yield np.array([[END_HASH], [len(batch)]], np.uint64)

    def assign_ids(shard: int, hashes: np.ndarray, records: np.ndarray) -> None:
        ranks = np.empty(len(hashes), np.uint64)
        ranks[np.argsort(records[1], kind="stable")[::-1]] = np.arange(len(hashes))
        table.write_shard(
            shard,
            hashes,
            np.stack([records[1], FIRST_WORD + shard + table.shards * ranks]),
        )

    run(
        table.reduce(
            texts.mapInArrow(
                lambda batches: table.blocks(count_tokens(batches)), BLOCK_SCHEMA
            ),
            assign_ids,
        )
    )
    table.share(spark)
    return table


def _write_ngram_table(
    blocks: DataFrame, table: CountTable, lower_table: CountTable | None
) -> DataFrame:
    """Write one order's table, emitting continuation counts for n-gram suffixes and context counts for prefixes."""

    def reduce_shard(
        shard: int, hashes: np.ndarray, records: np.ndarray
    ) -> Iterable[pa.RecordBatch] | None:
        length = table.key_width
        table.write_shard(shard, hashes, records[length:])
        if lower_table is None:
            return None
        *tokens, counts = records[: length + 1].compress(records[length] > 0, axis=1)
        lower_records = np.zeros((length + 4, 2, len(counts)), np.uint64)
        for row, field in enumerate([*tokens[1:], 1]):
            lower_records[row, 0] = field
        for row, field in enumerate(
            [*tokens[:-1], 0, counts, counts == 1, counts == 2, counts > 2]
        ):
            lower_records[row, 1] = field
        return lower_table.blocks([lower_records.reshape(length + 4, -1)])

    return table.reduce(blocks, reduce_shard)


def _count_of_counts(spark: SparkSession, tables: list[CountTable]) -> list[list[int]]:
    """Return the sum of each table's first count field, followed by its histogram over 1, 2, 3, 4 and 5+."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(tables), 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for row, table in zip(sums, tables):
                _, _, codes, distinct_counts, *_ = table.map_shard(shard)
                counts = distinct_counts.astype(np.int64)[codes]
                row += [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    shards = spark.range(
        tables[0].shards, numPartitions=min(tables[0].shards, get_task_count(spark))
    )
    totals = dict(
        shards.mapInArrow(summarize_shards, "cell bigint, value bigint")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    return [
        [totals[6 * table_index + cell] for cell in range(6)]
        for table_index in range(len(tables))
    ]


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discounts: list[float],
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probabilities, backing off fully for unseen contexts."""
    total, n1, n2, n3_plus = context_stats
    backoff_mass = discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus
    discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_probs) / np.maximum(total, 1),
        lower_probs,
    )
