"""Publications as records, and the network of authors that joint records make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.operators.components import connected_components
from campusflow.operators.visits import normalized_name


def canonical_author(text: Column) -> Column:
    """A badge number in plain decimal digits, so ``7``, ``007`` and ``+7`` are one author; other texts as they are."""
    return F.coalesce(strict_int(text).cast("string"), text)


def publication_register(events: DataFrame) -> DataFrame:
    """(publication_id, published, authors, organizations): one record per publication id.

    ``published`` is the earliest time of its lines.  Both lists hold each
    value once, in code point order, without empty ones; they can be empty.
    Names of organisations that differ in case or padding are one.
    """

    def listed(value: Column) -> Column:
        return F.sort_array(F.collect_set(F.nullif(value, F.lit(""))))

    return events.groupBy("publication_id").agg(
        F.min("ts").alias("published"),
        listed(canonical_author(F.col("person_id"))).alias("authors"),
        listed(normalized_name(F.col("organization"))).alias("organizations"),
    )


def collaboration_clusters(register: DataFrame) -> DataFrame:
    """(author, cluster, cluster_size): authors that joint publications connect, directly or over others.

    ``cluster`` is its smallest author text.  Each author of a record is
    linked to the record's first one, so a record with many authors adds one
    link for each, not one for each pair.  The record without an id says
    nothing about who worked together and is left out.
    """
    links = register.where("publication_id <> ''").select(
        F.explode("authors").alias("a"), F.get("authors", F.lit(0)).alias("b")
    )
    found = connected_components(links.select(F.col("a").alias("node")), links)
    return found.select(F.col("node").alias("author"), F.col("component").alias("cluster"), F.col("size").alias("cluster_size"))
