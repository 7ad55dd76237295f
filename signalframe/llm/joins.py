"""A salted join for skewed keys, implemented in pure Spark SQL.

Adaptive query execution splits a skewed partition only for some plan shapes, and only after the shuffle write. Joins on
duplicate texts, high-degree graph nodes and common phrases are inherently skewed, so they are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.frames import unique_column_name
from signalframe.session import get_task_count

# Keys are counted per hash bucket. Non-skewed keys in a skewed bucket add at most about 3% to the lookup side.
BUCKETS_PER_TASK = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``df.join(lookup, keys, how)``, salted so no key sends much over an even share of ``df`` to one task.

    Rows with a skewed key are salted by hashing the ``salt_by`` columns, which should distinguish those rows, and the
    key's ``lookup`` rows are replicated for each salt value. Null keys never match. ``df`` is counted before the join,
    so it must be deterministic and should be materialized or cheap to recompute.
    """
    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can be salted.")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            "The keys must have the same types on both sides, or equal ones would hash apart."
        )
    n_tasks = get_task_count(df.sparkSession)
    bucket_col, n_salts_col, salt_col = (
        unique_column_name(df.join(lookup, list(keys)), name)
        for name in ("bucket", "pieces", "salt")
    )
    key_bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_TASK * n_tasks))

    rows_per_task = df.count() // n_tasks + 1
    salt_counts = df.groupBy(key_bucket.alias(bucket_col)).agg(
        F.ceil(F.count("*") / rows_per_task).cast("int").alias(n_salts_col)
    )
    # Safe to broadcast: each skewed bucket exceeds one task's share of rows, so there are fewer of them than tasks.
    skewed_buckets = F.broadcast(salt_counts.filter(F.col(n_salts_col) > 1))
    df, lookup = (
        side.withColumn(bucket_col, key_bucket).join(skewed_buckets, bucket_col, "left")
        for side in (df, lookup)
    )

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted = df.withColumn(salt_col, F.pmod(F.hash(*salt_by), n_salts)).drop(
        bucket_col, n_salts_col
    )
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(bucket_col, n_salts_col)
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
