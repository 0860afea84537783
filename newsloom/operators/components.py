"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import stage


def components(links: DataFrame) -> DataFrame:
    """Connected components: (id, label), label being the smallest id reached.

    Every node's larger neighbours are tied to its smallest one, then its smaller
    neighbours, in turns, until only stars are left.  ``links`` has a and b.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a != b").distinct(), "links")
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_b")).select(
            "a", F.least("a", "_b").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stage(small.select("b", "m").union(least).toDF("a", "b")
                      .filter("a != b").distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label"))
