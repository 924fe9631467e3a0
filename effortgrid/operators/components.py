"""Connected components of a graph given as an edge table.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) needs O(log^2 n) rounds of joins and
min-aggregations and never gathers a component's members in one place.  Every
round is written to the shared folder, which cuts the lineage: a lost executor
only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return adj.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Large-star leaves every edge pointing from the larger id to a smaller one.
    m = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(m.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every component is a star: each node has one edge down, or only edges up."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where((F.col("down") > 1) | ((F.col("down") == 1) & (F.col("up") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v) with the smallest id it is connected to.

    Returns (id, label), one row per node that has an edge to another node.
    Self loops, repeated edges and NULL ends add nothing.
    """
    spark = edges.sparkSession
    plain = edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    e = materialize(plain.distinct(), run_path(spark, "edges"))
    while not _is_settled(e):
        e = materialize(_small_star(_large_star(e)), run_path(spark, "edges"))
    return e.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
        e.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct()
    )
