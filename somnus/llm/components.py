"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns ``a``, ``b``);
    root is the smallest node of the component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then gathers its smaller
    neighbours there. The number of rounds grows with the logarithm of the
    component size; each round's links are written to shared storage. Self
    links and repeated links are harmless, no links give no rows.
    """
    down = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = stored(links.where("a <> b").select(*down(F.col("a"), F.col("b"))).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
