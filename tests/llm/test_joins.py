from collections import Counter

import pytest
from pyspark.sql import functions as F

from signalframe.llm.joins import salted_join
from signalframe.session import INITIAL_PARTITIONS, default_options


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    skewed_rows = [(7, i, "hot") for i in range(300)] + [
        (i, i, None) for i in range(40)
    ]
    edge_case_rows = [(None, 1, "no key")] * 90 + [(7, None, "repeated")] * 3
    df = spark.createDataFrame(
        skewed_rows + edge_case_rows, "key bigint, member bigint, Salt string"
    )
    lookup_rows = [
        (7, "a", 1),
        (7, "a", 1),
        (7, "b", None),
        (8, "c", 3),
        (None, "d", 4),
        (99, "e", 5),
    ]
    lookup = spark.createDataFrame(lookup_rows, "key bigint, bucket string, pieces int")
    for left, right in [(df, lookup), (df.limit(0), lookup), (df, lookup.limit(0))]:
        salted = salted_join(left, right, ["key"], ["member"], how)
        unsalted = left.join(right, "key", how)
        assert salted.dtypes == unsalted.dtypes
        assert Counter(salted.collect()) == Counter(unsalted.collect())


def test_distributes_skewed_key_across_partitions(spark, without_broadcasts):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup = spark.range(60_000).toDF("key")
    no_coalesce_options = {
        INITIAL_PARTITIONS: "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with default_options(spark, no_coalesce_options):
        salted_sizes, unsalted_sizes = (
            [
                partition["count"]
                for partition in joined.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            for joined in (
                salted_join(df, lookup, ["key"], ["id"]),
                df.join(lookup, "key"),
            )
        )
    assert sum(salted_sizes) == sum(unsalted_sizes) == 60_000
    assert max(unsalted_sizes) >= 20_000 and max(salted_sizes) < 5_000


def test_rejects_unsupported_join_type_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(df, df, ["id"], ["id"], "full")
    with pytest.raises(ValueError, match="same types"):
        salted_join(df, df.select(F.col("id").cast("int")), ["id"], ["id"])
