"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected links (``a``, ``b``) with its component's smallest node.

    Returns ``node``, ``component``. Alternates two steps until the links stop changing:
    every node hands its larger neighbours to its smallest neighbour, then every node
    hands its smaller neighbours to the smallest of them. The links end as stars around
    the smallest node. Each step aggregates before it shuffles back, nothing is gathered
    on the driver but one checksum, and each round's links are written to the shared
    folder. Self-links and repeated links are harmless; links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    edges, last = stored(edges, "links"), None
    while True:
        both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
            edges.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
        least = both.groupBy("n").agg(F.min("m").alias("m")).select("n", F.least("n", "m").alias("least"))
        large = (both.where("m > n").join(least, "n")
                     .select(F.col("m").alias("hi"), F.col("least").alias("lo")).where("hi > lo").distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                      .union(least.select("hi", F.col("least").alias("lo"))).where("hi > lo").distinct())
        edges = stored(small, "links")
        # The links of this round against those of the last, by count and two order-free sums.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                        F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if now == last:
            break
        last = now
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
