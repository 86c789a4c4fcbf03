"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) a ``component`` shared by all nodes it reaches.

    Each pass lets every node follow its neighbour (or itself) that comes first in an order
    drawn anew for the pass, then merges nodes that were followed. A constant share of the
    nodes disappears per pass whatever the graph's shape, so a long chain takes a number
    of passes that grows with the logarithm of its length. Everything is a partial aggregate or
    a join on nodes; no node's neighbours are gathered. Returns (node, component), where
    component is one of the nodes; an empty table gives an empty result.
    """
    links = keep(links.select("a", "b").where("a <> b").distinct())
    steps = []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(steps)), "other")
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        nearest = both.groupBy("node").agg(F.min(F.struct(order.alias("h"), "other")).alias("n"))
        own = F.struct(F.xxhash64(F.lit(len(steps)), "node").alias("h"), F.col("node").alias("other"))
        step = keep(nearest.select("node", F.least("n", own)["other"].alias("next")))
        steps.append(step)
        left, right = (
            step.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next")) for c in "ab"
        )
        links = keep(
            links.join(left, "a")
            .join(right, "b")
            .where("a_next <> b_next")
            .select(F.col("a_next").alias("a"), F.col("b_next").alias("b"))
            .distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = steps.pop().withColumnRenamed("next", "component")
    while steps:
        later = result.select(F.col("node").alias("next"), "component")
        result = steps.pop().join(later, "next", "left").select(
            "node", F.coalesce("component", "next").alias("component")
        )
    return result
