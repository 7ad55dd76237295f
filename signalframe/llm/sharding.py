"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child derives an exponential arrival time from the row's key and its own name, with its weight as
the rate, and the earliest is selected (Weil et al., 2006). Draws are independent of siblings, so when weights change,
rows move only into subtrees that gained weight or out of those that lost some.

Naively adding a shard to a rack also raises its region's weight, which moves rows onto that region's other shards. A
tree can therefore reserve *placeholder* shards, which have weight but receive no rows: a descent that ends on one is
rejected, and its region draws its next arrival time. Filling a placeholder or adding a region then moves rows only onto
the new shards, while every shard still gets its exact share in expectation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.arrays import mix64, hash_to_uniform
from signalframe.llm.frames import unique_column_name
from signalframe.session import get_task_count


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A ``number`` of ``None`` marks a placeholder."""

    number: int | None
    weight: float = 1.0


# Maps names to children, nested to any depth, e.g. ``{"eu": {"rack-1": {"a": Shard(0), "b": Shard(1, weight=2)}}}``.
Tree = Mapping[str, "Tree | Shard"]


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> Tree:
    """Fill racks and regions in order with equal-weight shards numbered from 0. Placeholders pad the last region."""
    shards_per_region = racks_per_region * shards_per_rack
    tree = {}
    for index in range(-(-n_shards // shards_per_region) * shards_per_region):
        rack = tree.setdefault(f"region-{index // shards_per_region}", {}).setdefault(
            f"rack-{index // shards_per_rack}", {}
        )
        rack[f"shard-{index}"] = Shard(index if index < n_shards else None)
    return tree


def shard_for_key(key: Column | str, tree: Tree) -> Column:
    """Return the shard number for a key of any type. Equal keys share a shard, and null is treated as a regular key."""
    leaves = _leaves(tree)
    if any(leaf.weight < 0 for leaf in leaves) or not any(
        leaf.weight for leaf in leaves if leaf.number is not None
    ):
        raise ValueError(
            "The tree needs a shard of positive weight, and no weight may be negative."
        )

    def assign_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(
            assign_shards(tree, hashes.to_numpy().view(np.uint64)), pa.int32()
        )

    return F.arrow_udf(assign_batch, "int")(F.xxhash64(key))


def with_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    With ``key="text"``, identical texts are colocated. Rows with the same ``doc_id``, or a null one, get adjacent slots
    in unspecified order. No task holds a whole shard: each numbers one hash bucket, offset by the preceding buckets.
    """
    bucket_col = unique_column_name(docs, "stripe")
    offset_col = unique_column_name(docs, "offset")
    sort_key = F.xxhash64(F.lit("slot"), "doc_id")
    sharded = docs.withColumn("shard", shard_for_key(key, tree))
    bucketed = sharded.withColumn(
        bucket_col,
        F.shiftright(sort_key, 64 - get_task_count(docs.sparkSession).bit_length()),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, preceding_count.alias(offset_col))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", bucket_col).orderBy(sort_key, "doc_id")
        )
        - 1
    )
    numbered = bucketed.join(offsets, ["shard", bucket_col], "left").withColumn(
        "slot", F.col(offset_col) + index_in_bucket
    )
    return numbered.drop(bucket_col, offset_col)


def assign_shards(tree: Tree, keys: np.ndarray) -> np.ndarray:
    """Return the shard for each 64-bit key, trying regions in arrival-time order until a non-placeholder is reached."""
    regions = [
        (name, region) for name, region in tree.items() if _subtree_weight(region) > 0
    ]
    hashes = np.stack([_salted_hash(keys, name) for name, _ in regions])
    arrival_times = np.stack(
        [
            _exponential_arrival_time(region_hashes, region)
            for region_hashes, (_, region) in zip(hashes, regions)
        ]
    )
    shards = np.full(len(keys), -1)
    while len(unassigned := np.flatnonzero(shards < 0)):
        selected = arrival_times[:, unassigned].argmin(axis=0)
        for index, (_, region) in enumerate(regions):
            rows = unassigned[selected == index]
            shards[rows] = _descend_once(region, hashes[index, rows])
            hashes[index, rows] = mix64(hashes[index, rows])
            arrival_times[index, rows] += _exponential_arrival_time(
                hashes[index, rows], region
            )
    return shards


def _descend_once(node: Tree | Shard, keys: np.ndarray) -> np.ndarray:
    """Return the shard under ``node`` that each key maps to, or -1 for a placeholder."""
    if isinstance(node, Shard):
        return np.full(len(keys), -1 if node.number is None else node.number)
    children = [
        (_salted_hash(keys, name), child)
        for name, child in node.items()
        if _subtree_weight(child) > 0
    ]
    selected = np.argmin(
        [_exponential_arrival_time(hashes, child) for hashes, child in children], axis=0
    )
    shards = np.empty(len(keys), np.int64)
    for index, (hashes, child) in enumerate(children):
        shards[selected == index] = _descend_once(child, hashes[selected == index])
    return shards


def _salted_hash(keys: np.ndarray, salt: str) -> np.ndarray:
    return mix64(keys ^ np.uint64(xxhash.xxh3_64_intdigest(salt.encode())))


def _exponential_arrival_time(hashes: np.ndarray, node: Tree | Shard) -> np.ndarray:
    return -np.log(hash_to_uniform(hashes)) / _subtree_weight(node)


def _subtree_weight(node: Tree | Shard) -> float:
    return sum(leaf.weight for leaf in _leaves(node))


def _leaves(node: Tree | Shard) -> list[Shard]:
    return (
        [node]
        if isinstance(node, Shard)
        else [leaf for child in node.values() for leaf in _leaves(child)]
    )
