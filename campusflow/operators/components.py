"""Connected components of a link table of any size.

Every round, each node follows the neighbour with the lowest rank, or itself,
where ranks are drawn anew from a hash of the round.  Links between nodes that
follow the same one disappear, and about half of the nodes or more drop out,
so the table shrinks from round to round and the number of rounds grows with
the logarithm of the table.  Each round is saved, so none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.workspace import written

SPREAD = 16


def _look_up(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """Left join on ``key``; rows that share a key, as a large component's do, go to many tasks."""
    spread = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int"))
    return parted.join(spread, [key, "_part"], "left").drop("_part")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component, size) for every distinct ``node``, linked by ``links`` (a, b).

    ``component`` is the smallest node that can be reached, itself included,
    and ``size`` the number of nodes in it.  Links must join known nodes;
    links of a node with itself change nothing.
    """
    known = nodes.distinct().select("node", F.col("node").alias("leader"))
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    turn = 0
    while not links.isEmpty():
        ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def rank(node: str):
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))

        followed = written(
            ends.groupBy(F.col("a").alias("leader")).agg(F.min(rank("b")).alias("lowest")).select(
                "leader",
                F.least("lowest", F.struct(F.xxhash64(F.lit(turn), "leader").alias("rank"), F.col("leader").alias("node")))["node"].alias("next"),
            ),
            "followed-nodes",
        )
        known = written(
            _look_up(known, "leader", followed).select("node", F.coalesce("next", "leader").alias("leader")), "node-leaders"
        )
        moved = links
        for side in "ab":
            step = followed.select(F.col("leader").alias(side), F.col("next").alias(f"{side}_next"))
            moved = moved.join(step, side)
        links = written(
            moved.where("a_next <> b_next")
            .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    named = known.groupBy("leader").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return _look_up(known, "leader", named).select("node", "component", "size")
