import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm.arrays import mix64
from signalframe.llm.queries import shard_assignments
from signalframe.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    with_shards,
)
from signalframe.session import default_options
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

KEYS = mix64(np.arange(200_000, dtype=np.uint64))


def make_two_region_topology(
    first_shard_weight: float = 1, vacant_weight: float = 3
) -> dict:
    return {
        "east": {
            "a": {"x": Shard(0, first_shard_weight), "y": Shard(1, 2)},
            "b": {"x": Shard(2), "y": Shard(None, vacant_weight)},
        },
        "west": {"a": {"x": Shard(3, 4), "y": Shard(4, 2), "z": Shard(5, 0)}},
    }


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_shard_weights():
    fractions = np.bincount(
        assign_shards(make_two_region_topology(), KEYS), minlength=6
    ) / len(KEYS)
    np.testing.assert_allclose(fractions, [0.1, 0.2, 0.1, 0.4, 0.2, 0], atol=0.004)


@pytest.mark.parametrize("vacant_weight", [0, 3])
def test_rows_move_only_into_subtrees_with_increased_weight(vacant_weight):
    before, after = (
        assign_shards(make_two_region_topology(weight, vacant_weight), KEYS)
        for weight in (1, 3)
    )
    moves = set(zip(before[before != after], after[before != after]))
    assert not any(target in (3, 4) for _, target in moves)
    if not vacant_weight:
        assert {move for move in moves if move[0] < 3} == {(1, 0), (2, 0), (2, 1)}
    assert (after == 0).mean() == pytest.approx(3 / 12, abs=0.004)


@pytest.mark.parametrize("shards", [1, 4, 15, 16, 40, 48])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(shards):
    before = assign_shards(build_uniform_tree(shards), KEYS)
    after = assign_shards(build_uniform_tree(shards + 1), KEYS)
    assert set(after[before != after]) == {shards}
    np.testing.assert_allclose(np.bincount(after), len(KEYS) / (shards + 1), rtol=0.06)


def test_slots_are_independent_of_partition_count(spark):
    docs = spark.range(3000).toDF("doc_id")
    assignments = collect_by_id(with_shards(docs, build_uniform_tree(5)))
    assert_contiguous_slots(assignments.values())
    with default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40"}
    ):
        assert (
            collect_by_id(with_shards(docs.repartition(3), build_uniform_tree(5)))
            == assignments
        )


def test_handles_edge_case_inputs(spark):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        [None, None, 1, 1, *range(2, 2 * len(EDGE_CASE_TEXTS) - 2)],
    )
    docs = docs.withColumns(
        {name: F.lit("kept") for name in ("stripe", "OFFSET", "count", "shard")}
    )
    rows = with_shards(docs, build_uniform_tree(3), key="text").collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and len(
        {(row.text, row.shard) for row in rows}
    ) == len(EDGE_CASE_TEXTS)
    assert {(row.stripe, row.OFFSET, row["count"]) for row in rows} == {("kept",) * 3}
    assert with_shards(documents(spark, []), build_uniform_tree(3)).collect() == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", {"east": {"a": {"x": Shard(None)}}})


def test_query_assigns_shard_to_every_document(spark, corpus_dir, sample_texts):
    rows = collect_by_id(shard_assignments(spark, corpus_dir))
    assert_contiguous_slots(rows.values())
    for doc_id, text in sample_texts.items():
        row = rows[doc_id]
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
