"""Connected components of a table of links.

Each round points every node at the smallest node it knows of, first among
its larger neighbours and then among its smaller ones, so the links fold into
stars around the smallest node of each component in a number of rounds that
grows with the logarithm of the longest chain. Minima are partial aggregates,
and each round's links are written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import stable


def _to_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node points at the node's smallest neighbour."""
    both = links.union(links.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        others.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with a smaller one."""
    current = stable(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while True:
        # The links are all stars around the same nodes once a round changes nothing.
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
        ).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        current = stable(_to_smaller(_to_larger(current)))
