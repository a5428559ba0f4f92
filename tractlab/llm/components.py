"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    Returns ``(node, component)``. Edges with a null end and loops are
    ignored. Alternating large-star and small-star steps (Kiveris et al.,
    2014) turn each component into a star around its smallest node. A step is
    one grouped minimum and one join, so a node with very many neighbours is
    combined map-side and its join partition can be split; the number of
    steps grows with the logarithm of the longest path.
    """
    current = materialise(
        edges.select(
            F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
        )
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "component-edges",
    )
    before = _fingerprint(current)
    while before[0]:
        current = materialise(_small_star(_large_star(current)), "component-stars")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(
        edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
    )
    nearest = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.join(nearest, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (
        edges.join(nearest, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return nearest.withColumnRenamed("least", "component").unionByName(moved).distinct()
