"""Connected components of a link table, found by rounds of joins; no component is ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_root


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("child <> parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each end of ``links`` (``a``, ``b``: long).

    Every round first hangs the larger neighbours of a node on its smallest
    neighbour, then does the same with the smaller ones.  The links become
    stars around the smallest nodes after a number of rounds that grows with
    the logarithm of the longest chain.  Null ends and loops are ignored.
    """
    shared_root(links.sparkSession)
    stars = _distinct_links(
        links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("a is not null and b is not null")
    ).checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if state == before or not state[0]:
            break
        before = state
        ways = stars.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(stars.select("parent", "child"))
        least = ways.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = _distinct_links(
            ways.where("v > u").join(least, "u").select(F.col("v").alias("child"), F.col("least").alias("parent"))
        )
        root = large.groupBy("child").agg(F.min("parent").alias("root"))
        stars = _distinct_links(
            large.join(root, "child").select(
                F.explode(F.array(F.struct("child", F.col("root").alias("parent")), F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")))).alias("x")
            ).select("x.*")
        ).checkpoint()
    nodes = stars.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return nodes.union(stars.select("parent", "parent").distinct())
