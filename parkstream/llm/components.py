"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkstream.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """`(node, root)` for every node of `links(a long, b long)`: root is the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node it knows. Links only shrink in number, and the rounds grow with the logarithm of the
    longest chain. No links give an empty table; a link from a node to itself is ignored.
    """
    links = _distinct(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours of every node hang under the smallest node next to it.
        larger = _distinct(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Then each node and its smaller neighbours hang under the smallest of them.
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        links = stored(_distinct(smaller.unionByName(low.select("u", F.col("m").alias("v")))), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state


def _distinct(links: DataFrame) -> DataFrame:
    return links.select("u", "v").distinct()
