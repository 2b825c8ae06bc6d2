"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for each node of a link.

    ``links`` has integer columns ``a`` and ``b``; loops, repeats and nulls don't
    matter. Every round hangs the neighbours of each node on the smallest of
    them, first the larger ones, then the smaller ones with the node itself,
    until nothing moves: then each node hangs on its component's smallest. The
    rounds grow with the logarithm of the longest path. Each node's minimum is
    aggregated before it is joined to the links, so a node with very many links
    is combined early and its rows can be split.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (new := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = new
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least-neighbours")
        large = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        hung = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        now = materialize(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
