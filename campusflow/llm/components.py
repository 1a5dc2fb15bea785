"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize, salted_join


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``least``, the smallest of u and all its neighbours."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return salted_join(links, least, ["u"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v).

    A component is named by its smallest node.  Every round first links each
    node's larger neighbours, then its smaller ones, to the smallest node in
    sight; a component thus turns into a star around its smallest node within
    few rounds.  Each round is written to the shared folder.
    """
    links = materialize(links.where("u <> v").select("u", "v").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        near = _with_least(larger.distinct())
        smaller = near.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        links = materialize(smaller.where("u <> v").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
