"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on the least it knows."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.select("a", F.col("m").alias("b"))
            .union(small.where("b <> m").select("b", "m")).distinct())


def components(links: DataFrame) -> DataFrame:
    """Nodes of the links ``a``, ``b`` (long) with ``component``, the least node that each can reach.

    Alternates large and small stars until nothing changes, in about as many
    rounds as the logarithm of the longest chain. Null ends and links of a node
    to itself are ignored. Each round is written, so a lost executor repeats one
    round; a node's neighbours are only joined and aggregated, never gathered.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, links = now, staged(_stars(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
