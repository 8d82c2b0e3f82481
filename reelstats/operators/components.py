"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstats.session import stored


def _toward_smallest(links: DataFrame, key: str, other: str) -> DataFrame:
    """The links with ``smallest``: the least of ``key``'s neighbours ``other`` and itself."""
    least = links.groupBy(key).agg(F.min(other).alias("_least"))
    smallest = least.select(key, F.least("_least", key).alias("smallest"))
    return links.join(smallest, key)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: each node's larger neighbours link to its smallest
    one, then each node's smaller neighbours do. Paths shrink to stars in about log(nodes) rounds.
    Links that are repeated, or that lead from a node to itself, are allowed; those with nulls are not
    links; no links give no rows.
    """
    stars = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (
                stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
                .union(stars.select("low", "low"))
                .distinct()
            )
        seen = state
        both = stars.union(stars.select("low", "high"))
        large = _toward_smallest(both, "high", "low").where("low > high")
        large = large.select(F.col("low").alias("high"), F.col("smallest").alias("low")).distinct()
        small = _toward_smallest(large, "high", "low")
        ends = F.array(F.struct("high", F.col("smallest").alias("low")), F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))
        stars = stored(small.select(F.inline(ends)).where("high != low").distinct(), "links")
