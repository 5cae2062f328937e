"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is
    named by its smallest node.

    Rounds of large-star and small-star steps pull links towards the smallest
    node they know, until every component is a star. Each round is written out,
    so lost executors don't restart the chain. Minima are combined before the
    shuffle, and joins on crowded nodes can be split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.where("least < a")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest).distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
