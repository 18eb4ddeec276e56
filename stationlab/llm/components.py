"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.tables import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for each node but the roots.

    ``edges`` has columns a and b of one sortable type. Each round links every node
    to the smallest one near it: first the larger neighbours of all nodes, then the
    smaller ones. Rounds are written as tables until nothing changes; their number
    grows with the logarithm of the longest path. No task gathers a node's edges.
    """
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = stored(large, f"{name}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")
        links = stored(small.where(F.col("a") != F.col("b")).distinct(), f"{name}-small")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
