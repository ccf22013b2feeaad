"""Connected components of large graphs, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaclust.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the least id that can be reached.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each step rewires every id's
    neighbours to its least neighbour, which keeps components and leaves at most as many links.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")).filter("a < b").distinct()
        down = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        root = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(root, "u").select(F.col("m").alias("a"), F.explode(F.array("u", "v")).alias("b")).filter("a < b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pairs = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return pairs.union(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
