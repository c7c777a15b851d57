"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    tied = links.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return tied.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: bigint) -> one row (node, root) per node that is not its component's smallest.

    Each step is written to shared storage, so a lost executor costs one step, and the
    number of steps grows with the logarithm of the longest path. No links: no rows.
    """
    links = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == seen or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        links = materialize(_small_star(_large_star(links)), "links")
