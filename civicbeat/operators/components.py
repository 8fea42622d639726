"""Connected components of links that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat.operators.joins import spread_join
from civicbeat.sources.storage import stage


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it can reach, for every id in the columns ``a`` and ``b`` of ``links``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Each step is an
    aggregation and a join that deals the links of a node with very many of
    them over several tasks.  Links that name the same id twice are skipped.
    """
    edges, before = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select(
            "a", F.least("a", "m").alias("m"), "n")
        large = spread_join(both, smallest, ["a"], smallest, "n", 2 * now[0]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        small = spread_join(large, lowest, ["a"], lowest, "n", 2 * now[0]).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, before = stage(small.union(lowest.select("a", "m")).distinct(), "links"), now
