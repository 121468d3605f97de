"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node
    in ``links`` (``a``, ``b``, longs). Nodes without a link have no row.

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto the smallest neighbour, which halves the depth of chains; it ends when
    the links no longer change. Rounds are written to the shared folder.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = materialize(large.distinct(), "links-large")
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(down, "a")
        small = (joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(down.select("a", F.col("low").alias("b"))))
        edges = materialize(small.distinct(), "links-small")
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum")).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
