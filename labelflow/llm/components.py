"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest node reachable.  Each pass hangs the larger
    neighbours of a node, then the smaller ones, under the smallest neighbour;
    the passes end when every node hangs directly under its component.  A node
    with very many links is only ever aggregated, never gathered.  Links with a
    null end, and links of a node to itself, count for nothing.
    """
    edges = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct())
        edges = materialize(spark, small, "links")
        parents = edges.select(F.col("a").alias("b")).distinct()
        if (edges.groupBy("a").count().where("count > 1").isEmpty()
                and edges.join(parents, "b", "left_semi").isEmpty()):
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
