"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph ``edges`` (columns ``a`` and ``b``, one ordered type, not null).

    Returns ``node`` and ``root``, the smallest node it can reach, for every node
    that has an edge to another. Alternating large-star and small-star steps
    attach nodes to ever smaller neighbours. They never gather the neighbours
    of a node, so one of very high degree does no harm. Rounds grow with the
    logarithm of the longest way, and each is stored.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    links, before = cut_lineage(links), None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = after
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
