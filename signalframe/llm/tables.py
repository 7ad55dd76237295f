"""Read text tables from a data directory and locate public tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from signalframe.sources.folders import count_files, get_folder_size
from signalframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SMALL_FILE_BYTES = 128 << 20


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table with its declared schema.

    Document processing is expensive per byte, so documents in a single small file are repartitioned across all cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if (
        name == "documents"
        and count_files(spark, path) == 1
        and get_folder_size(spark, path) <= SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(file_name: str) -> str:
    """Return the path of ``file_name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)
