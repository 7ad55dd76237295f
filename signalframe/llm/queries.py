"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.chat import render_speaker_perspectives
from signalframe.llm.decontamination import find_benchmark_matches
from signalframe.llm.language_model import train_language_model, with_language_scores
from signalframe.llm.lattice import PieceVocabulary
from signalframe.llm.repeats import remove_duplicate_substrings
from signalframe.llm.segmentation import sample_segmentations
from signalframe.llm.sharding import build_uniform_tree, shard_for_key, with_shards
from signalframe.llm.simhash import simhash_groups
from signalframe.llm.tables import read_text_table, tokenizer_path
from signalframe.llm.token_counts import count_by_section
from signalframe.llm.toxicity import train_toxicity, with_toxicity

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
HELD_OUT_FOLD = 2


def held_out(n_folds: int) -> Column:
    """Return whether a row is in the fold held out from training, based on the CRC-32 of its ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards, and report its stored size and checksum.

    ``law`` is the sharding strategy, here ``key``: the shard depends only on the id and the number of shards.
    ``grown_shard`` is the document's shard after resharding to 41.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_text_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_for_key("doc_id", build_uniform_tree(SHARDS + 1)).alias("grown_shard"),
    )
    sharded = with_shards(docs, build_uniform_tree(SHARDS))
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, using a model trained on 75% of the labels."""
    docs = read_text_table(spark, data_dir)
    model = train_toxicity(
        docs, read_text_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    scored = with_toxicity(docs, model).withColumn("held_out", held_out(4))
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "evidence", "passages"
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence, based on the tokenization of the full document."""
    return count_by_section(
        read_text_table(spark, data_dir), tokenizer_path(RANK_FILE)
    ).drop("name")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_benchmark_matches(
        read_text_table(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their probabilities and inclusion scores."""
    return sample_segmentations(
        read_text_table(spark, data_dir),
        PieceVocabulary.load(tokenizer_path(PIECE_MODEL)),
    )


def substring_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 35-word windows, and hash the remaining words."""
    docs = remove_duplicate_substrings(
        read_text_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles, and group documents linked by Hamming distance <= 4."""
    return simhash_groups(read_text_table(spark, data_dir), width=4, distance=4)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney trigram model trained on six of seven folds."""
    docs = read_text_table(spark, data_dir).withColumn("held_out", held_out(7))
    model = train_language_model(docs.filter(~F.col("held_out")), order=3)
    scored = with_language_scores(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, and add loss masks."""
    return render_speaker_perspectives(
        read_text_table(spark, data_dir, "conversations")
    )
