"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.joins import salted_join
from signalframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two columns of non-null nodes, in either direction, and may contain duplicates. The edge count never
    increases, and the number of iterations grows with the logarithm of the component size. The neighbours of a
    high-degree node are never collected: their minimum is computed by aggregation and propagated with salted joins.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        min_neighbours = materialize(_min_neighbours(edges))
        if _is_star_forest(min_neighbours):
            return edges
        # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_edges = salted_join(
            edges,
            min_neighbours.select(F.col("node").alias("root"), "lowest"),
            ["root"],
            ["node"],
        )
        edges = materialize(
            large_star_edges.select("node", F.col("lowest").alias("root")).distinct()
        )
        # Small star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        small_star_edges = salted_join(
            edges, min_neighbours, ["node"], ["root"]
        ).select("root", "lowest")
        edges = materialize(_canonicalize_edges(small_star_edges.union(min_neighbours)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger ``node`` to the smaller ``root``, and deduplicate."""
    edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return, per node, the minimum of itself and its neighbours, its count of smaller neighbours and its degree."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    n_smaller = F.count_if(F.col("root") < F.col("node")).alias("smaller")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), n_smaller, F.count("*").alias("degree")
    )


def _is_star_forest(min_neighbours: DataFrame) -> bool:
    return min_neighbours.filter(
        (F.col("smaller") > 0) & (F.col("degree") > 1)
    ).isEmpty()
