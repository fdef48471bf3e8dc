"""Connected components of a graph that is larger than any task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of the links ``a``, ``b``.

    Each round shuffles the nodes' order, hands every node over to the first of
    itself and its neighbours, and draws the links between those that are left; a
    constant share of the nodes goes each time whatever the graph looks like, long chains
    included.  Components are named by one of their nodes.  First neighbours are
    found with partial minima in each task, so a node with many links costs no
    more than others.
    """
    links = saved(links.where("a != b").distinct(), "components")
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seed = F.lit(len(rounds))
        heads = saved(both.groupBy(F.col("a").alias("node"))
                      .agg(F.min(F.struct(F.xxhash64(seed, "b").alias("place"), F.col("b").alias("id"))).alias("first"))
                      .select("node", F.least(F.struct(F.xxhash64(seed, "node").alias("place"), F.col("node").alias("id")),
                                              "first")["id"].alias("head")), "components")
        rounds.append(heads)
        of_a, of_b = (heads.select(F.col("node").alias(c), F.col("head").alias(f"head_{c}")) for c in "ab")
        links = saved(links.join(of_a, "a").join(of_b, "b")
                      .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
                      .where("a != b").distinct(), "components")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    members = rounds[0].withColumnRenamed("head", "component")
    for heads in rounds[1:]:
        members = (members.join(heads.select(F.col("node").alias("component"), "head"), "component", "left")
                   .select("node", F.coalesce("head", "component").alias("component")))
    return members
