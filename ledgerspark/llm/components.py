"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage


def _pull(links: DataFrame) -> DataFrame:
    """Give every node ``a`` of the links ``a -> b`` the smallest node among itself and its ``b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of the links ``a, b`` that is not the smallest of its component.

    Two steps alternate until nothing changes. First each node hands its larger neighbours to the
    smallest one, then its smaller neighbours; links only get shorter, and components become
    stars around their smallest node after a number of rounds that grows with the logarithm of
    their size. Each round is written, so a lost executor costs one round at most.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    pairs, before = cut_lineage(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        pulled = _pull(large)
        small = pulled.select("a", F.col("low").alias("b")).unionByName(
            pulled.select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = cut_lineage(small.where("a > b").distinct())
