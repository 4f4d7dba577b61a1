"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``links``.

    ``links`` holds pairs ``a``, ``b``.  Each round ties a node's larger neighbours, then its
    smaller ones, to the smallest node next to it, until every component is a star around its
    smallest node.  The number of links never grows.  Rounds are written below ``path``.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before, number = None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct().write.parquet(
            f"{path}/round-{number}")
        edges = spark.read.parquet(f"{path}/round-{number}")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, number = now, number + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
