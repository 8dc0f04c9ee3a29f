"""Connected components of an undirected graph held as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round
is two aggregations and two joins over the edge list, and the number of
rounds grows with the logarithm of the component size, not its diameter.
Every round is checkpointed to the session's checkpoint folder so that the
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (child, parent) with child > parent, without self-loops or repeats."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        e.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    d = _both_ways(e)
    low = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.join(low, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("child"), F.col("m").alias("parent")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("child").agg(F.min("parent").alias("m"))
    joined = e.join(low, "child")
    moved = joined.where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent")
    )
    kept = low.select("child", F.col("m").alias("parent"))
    return moved.unionByName(kept).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    multi = e.groupBy("child").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    chained = e.join(e.select(F.col("child").alias("parent")), "parent", "left_semi")
    return multi.isEmpty() and chained.isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type.
    Returns ``(node, component)``; isolated nodes do not appear.
    """
    checkpoint_root(spark)
    e = _canonical(edges).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    return e.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        e.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    ).distinct()
