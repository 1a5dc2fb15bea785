"""Clusters of co-authors against a plain union of records."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from campusflow.operators import duckdb_sql as sql
from campusflow.operators.authorship import collaboration_clusters, publication_register
from campusflow.operators.components import connected_components
from campusflow.plans import table_jobs
from helpers import data_dir, duck_for


def joined(groups: list[list[str]]) -> dict[str, str]:
    """Each member's smallest reachable member."""
    root = {m: m for g in groups for m in g}

    def find(m: str) -> str:
        while root[m] != m:
            root[m] = root[root[m]]
            m = root[m]
        return m

    for group in groups:
        for member in group:
            a, b = sorted((find(group[0]), find(member)))
            root[b] = a
    return {m: find(m) for m in root}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_of_the_stored_log(spark, scale):
    records = duck_for(scale).execute(sql.PUBLICATION_RECORDS_SQL).fetchall()
    expected = joined([authors for publication, _, authors, _ in records if publication and authors])
    sizes = Counter(expected.values())
    got = table_jobs.collaboration_clusters(spark, data_dir(scale)).collect()
    assert len(got) == len(expected)
    assert {r["author"]: (r["cluster"], r["cluster_size"]) for r in got} == {a: (c, sizes[c]) for a, c in expected.items()}


def test_chains_stars_and_loners(spark):
    chain = [[f"c{i:03}", f"c{i + 1:03}"] for i in range(120)]
    random.Random(0).shuffle(chain)
    star = [["hub", f"s{i}"] for i in range(200)]
    groups = [*chain, *star, ["alone"], ["alone"]]
    nodes = spark.createDataFrame([(m,) for g in groups for m in g], "node string")
    links = spark.createDataFrame([(g[-1], g[0]) for g in groups], "a string, b string")
    expected = joined(groups)
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(nodes, links).collect()}
    sizes = Counter(expected.values())
    assert got == {m: (c, sizes[c]) for m, c in expected.items()}


def test_ways_to_write_a_number_are_one_author(spark):
    rows = [("7", "p1", "A "), ("007", "p2", "a"), ("+7", "p2", ""), ("ext-1", "p2", None), ("", "p3", "B"), ("9", "", "B"), ("8", "", "B")]
    events = spark.createDataFrame(rows, "person_id string, publication_id string, organization string").selectExpr("*", "timestamp_ntz'2024-01-01' as ts")
    register = publication_register(events)
    got = {r["publication_id"]: (r["authors"], r["organizations"]) for r in register.collect()}
    assert got == {"p1": (["7"], ["a"]), "p2": (["7", "ext-1"], ["a"]), "p3": ([], ["b"]), "": (["8", "9"], ["b"])}
    clusters = {tuple(r) for r in collaboration_clusters(register).collect()}
    assert clusters == {("7", "7", 2), ("ext-1", "7", 2)}
