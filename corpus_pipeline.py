"""Corpus pipeline that filters, deduplicates, decontaminates and encodes raw documents into token ids.

Each stage consumes the output of the previous stage. All but the last return exactly the columns of the
``documents`` table, so any extra columns are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.decontamination import drop_contaminated
from signalframe.llm.lattice import PieceVocabulary
from signalframe.llm.queries import PIECE_MODEL
from signalframe.llm.repeats import remove_duplicate_substrings
from signalframe.llm.segmentation import sample_segmentations
from signalframe.llm.simhash import drop_near_duplicates
from signalframe.llm.tables import read_text_table, tokenizer_path
from signalframe.llm.toxicity import train_toxicity, with_toxicity
from signalframe.session import get_session, materialize
from signalframe.sources.folders import publish_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents predicted toxic. Keeps all if either class is missing."""
    model = train_toxicity(docs, read_text_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).filter(F.col("predicted") == 0).select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), width=4, distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word windows and update ``n_chars``. Drop a document only if all its words are removed."""
    deduped_df = remove_duplicate_substrings(docs.select(COLUMNS), width=35)
    is_unchanged = F.col("n_removed") == 0
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).select(COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(COLUMNS), benchmark_df, threshold=0.8, width=5)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three SentencePiece encodings per document and check that each decodes to the original text."""
    return sample_segmentations(docs, PieceVocabulary.load(tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_text_table(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder whose content the encoded documents replace",
    )
    options = parser.parse_args()
    publish_table(
        run_pipeline(get_session("corpus pipeline"), options.data_dir), options.output
    )
