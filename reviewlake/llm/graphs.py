"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of `links` (`a`, `b`), `root`: the smallest node that it can reach.

    Large-star and small-star steps hang each node below ever smaller ones until only
    stars remain. A node's neighbours are never gathered: the smallest comes from a
    partial aggregate, and a join, which Spark can split, hands it to the others.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "links")
        large = materialize(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .distinct(), "links")
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "links")
        moved = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
