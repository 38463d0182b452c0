"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import kept


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node with a link to another.

    links: columns `a` and `b`. Each round links all larger neighbours of a node to its smallest
    neighbour, then all its smaller neighbours likewise, until every component is a star around its
    smallest node. A node's neighbours are aggregated and joined, never gathered in one place.
    """
    # One task for each core: links are small, and more tasks would only leave more shuffle files.
    tasks = links.sparkSession.sparkContext.defaultParallelism

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = kept(ordered(links)).coalesce(tasks), None
    while True:
        both = edges.union(edges.select("b", "a"))
        near = smallest(both).withColumn("low", F.least("low", "a"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = ordered(large.union(near.select("a", "low")).coalesce(tasks)).coalesce(tasks)
        joined = stars.join(smallest(stars), "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", "low"))
        edges = kept(ordered(small.coalesce(tasks)).coalesce(tasks))
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
