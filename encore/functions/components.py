"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import settled


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    siblings = (links.join(lowest, "u").where(F.col("v") > F.col("low"))
                .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return siblings.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    ``edges`` has two columns of long node ids.  Order, repeats and self-links
    don't matter; links to null are ignored.  The steps run until the links no
    longer change, which takes about log2 of the longest chain's length.  Only
    a row count and a checksum reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = settled(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1_000_003)).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = settled(_small_star(_large_star(links)))
    heads = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(heads)
