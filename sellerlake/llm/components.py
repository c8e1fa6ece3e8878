"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.shared import saved


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns a, b) with the smallest node it is connected to.

    Each pass links all larger neighbours of a node, then all smaller ones, to the smallest
    node seen, which shortens every path by about half; it ends when a pass changes no link.
    Only sums over the links reach the driver.  Returns (node, component); nodes without
    a link to another node are not listed.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.where("v > u").join(_least_neighbour(both), "u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u")
        links = saved(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                      .where("u <> v").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
