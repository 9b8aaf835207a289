"""Connected components of a link table by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node but the roots.

    ``links`` has the long columns ``a`` and ``b``.  Each round hangs the
    neighbours of a node onto the smallest of them, first the larger ones,
    then the smaller ones, and so halves the distances; it ends when every
    node hangs on its root.  Each link stays one row, however many a node has.
    """
    def tidy(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    def stable_sum(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = cut_lineage(links.filter("a != b").select(*tidy(F.col("a"), F.col("b"))).distinct(),
                        "links")
    seen = stable_sum(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").filter("b > a").select(*tidy(F.col("b"), F.col("m")))
                 .filter("a != b").distinct())
        large = cut_lineage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = cut_lineage(
            small.select(*tidy(F.col("b"), F.col("m"))).unionByName(
                least.select("a", F.col("m").alias("b"))).filter("a != b").distinct(), "links")
        now = stable_sum(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
