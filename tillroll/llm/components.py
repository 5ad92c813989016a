"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import checkpointed


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): the least of each node and its others, beside every pair."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` but the roots: root is the smallest reachable.

    Alternates large-star and small-star steps: each node hands its neighbours to the smallest of
    them, until every component is a star around its root.  The number of links never grows, and
    aggregates combine before each shuffle, so one component may hold most nodes.
    """
    stars = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select("node", F.col("other").alias("root"))
        seen = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_hang_on_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _hang_on_least(large)
        stars = checkpointed(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(small.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct())
