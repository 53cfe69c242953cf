"""Connected components of a graph given by its edges, as a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every node of ``edges`` (a, b) can reach, as (node, component).

    Each round links every node's larger neighbours to its smallest one, then its
    smaller ones; long chains shrink by half or more, and no node has to hold more
    than its smallest neighbour.  Nodes are whole numbers.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, known = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("to"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("to").alias("b"))
        larger = larger.distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("to"))
        links = (larger.join(down, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b")
                 .union(down.select("a", F.col("to").alias("b"))).distinct().checkpoint())
        # Done once every node has one smaller neighbour, which has none itself.
        state = links.agg(F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        known = state
