"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node each linked node can reach: ``node, root``.

    ``links`` has the columns ``a`` and ``b``. Every step hangs a node's larger
    neighbours, then its smaller ones, on the smallest of them, until the
    links form stars. The number of steps grows with the logarithm of the
    longest chain; all steps are joins and aggregates, so no component has to
    fit in one task.
    """
    edges = scratch.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct(), "links")
    before = None
    for step in range(1000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = scratch.write(small, f"links-{step}")
        scratch.drop("links" if step == 0 else f"links-{step - 1}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
