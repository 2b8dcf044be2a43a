"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.stored import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of the links (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the smallest node it sees,
    then ties itself and its smaller neighbours to it.  The number of steps grows with the logarithm of the graph, and
    no step gathers a node's neighbours in one place: minima are combined before the shuffle, stored, and joined back, so
    that Spark can split the links of a node with very many over several tasks.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
                  .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = store(large, "large-star")
        low = store(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        edges = store(small, "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
