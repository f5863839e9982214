"""Connected components of a large graph, kept in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hawkerlens.session import shared_dir


_THINNING_PASSES = 4


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links a < b that join the same components.

    A node with several smaller neighbours keeps its link to the smallest of
    them, and the others are linked to that one instead. In a dense group most
    of these links coincide, so after a few passes little more than one link
    per node is left.
    """
    for _ in range(_THINNING_PASSES):
        smallest = F.min("a").over(Window.partitionBy("b"))
        links = (links.select("a", "b", smallest.alias("low"))
                 .select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .filter("a < b").distinct())
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) from links a, b.

    Every node takes the smallest label among its neighbours, then the label
    of its label, until nothing changes. The second step halves the remaining
    distance, so long chains need few passes. The links are thinned first, as
    every pass joins all that are left. Each pass is written to the
    shared checkpoint folder, so a lost executor never restarts the loop.
    No links give an empty table.
    """
    shared_dir(links.sparkSession)
    pairs = thinned(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b"))
    edges = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
                                           F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")))).alias("edge")
                         ).select("edge.*").checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("component")).checkpoint()
    while True:
        seen = (edges.join(labels.toDF("neighbour", "seen"), "neighbour")
                .groupBy("node").agg(F.min("seen").alias("seen")))
        lower = labels.join(seen, "node").select(
            "node", F.least("component", "seen").alias("lower"), F.col("component").alias("before"))
        parents = lower.select(F.col("node").alias("lower"), F.col("lower").alias("above"))
        moved = (lower.join(parents, "lower")
                 .select("node", F.least("lower", "above").alias("component"), "before").checkpoint())
        labels = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return labels
