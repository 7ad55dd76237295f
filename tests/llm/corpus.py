"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two WORDS ",
    "É é no-break em\u0085next",
    "日本語 😀😀 ▁marked \x00nul",
    "?! ... --",
    "<|endoftext|> <s> </s>",
    "x" * 5000,
    "echo " * 300,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_random_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate random words, skewed toward low word IDs."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
