"""Members' hours and publications, and visit lengths, against plain counts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from campusflow.operators.presence import presence_and_publications
from campusflow.operators.visit_lengths import monthly_visit_lengths, visit_length_percentiles
from campusflow.operators.visits import organization_visits
from campusflow.plans import table_jobs
from helpers import data_dir


def test_members_of_several_organizations_and_equal_figures(spark):
    roster = spark.createDataFrame(
        [(1, "North", "staff"), (1, " NORTH ", "student"), (1, "South", "staff"), (2, "north", "staff"), (3, "North", "guest")]
        + [(4, "North", "staff"), (5, None, "staff"), (6, "East", "staff"), (7, "East", "staff"), (8, "North", "staff")],
        "person_id int, organization string, badge_kind string",
    )
    hours = spark.createDataFrame([(2024, 1, 2.0), (2024, 2, 4.0), (2024, 3, 9.0), (2024, 6, 1.0), (2024, 7, 1.0)], "year int, person_id int, hours double")
    facts = spark.createDataFrame(
        [(2024, "1", "p"), (2024, "001", "p"), (2024, "+2", "p"), (2024, "2", "q"), (2024, "4", "r"), (2024, "x", "r"), (2024, "6", "r")],
        "year int, person_id string, publication_id string",
    )
    got = {r["organization"]: tuple(r)[2:] for r in presence_and_publications(roster, hours, facts).collect()}
    assert got["south"] == (1, 2.0, 1, None)
    assert got["east"] == (2, 2.0, 1, None)
    # Hours 2, 4 and 0 with 1, 2 and 1 publications.
    assert got["north"][:3] == (3, 6.0, 4)
    assert got["north"][3] == pytest.approx(0.8660254037844387)
    assert len(got) == 3


def assert_percentiles_hold(rows, visits) -> None:
    """Each estimate lies within one percent of the visits around its percentile, and numbers are exact."""
    lengths = defaultdict(list)
    for visit in visits:
        seconds = int((visit["left"] - visit["entered"]).total_seconds())
        for month in (visit["entered"].month, None):
            lengths[visit["organization"], visit["entered"].year, month].append(seconds)
    assert len(rows) == len(lengths)
    for row in rows:
        found = lengths[row["organization"], row["year"], row["month"]]
        assert row["visits"] == len(found)
        for share, estimate in ((50, row["median_seconds"]), (90, row["p90_seconds"])):
            assert 100 * sum(s < estimate for s in found) <= (share + 1) * len(found)
            assert 100 * sum(s <= estimate for s in found) >= (share - 1) * len(found)


def test_visit_lengths_of_the_stored_log(spark):
    folder = data_dir("sf0.01")
    visits = organization_visits(table_jobs.parse_attendance(spark, folder)).collect()
    assert_percentiles_hold(table_jobs.visit_length_percentiles(spark, folder).collect(), visits)


def test_visit_lengths_beyond_the_size_of_a_sketch(spark):
    start = "timestamp_ntz'2023-01-01' + make_dt_interval(cast(id % 360 as int))"
    length = "make_dt_interval(0, 0, 0, pow(id * 7919 % 40009, 1.5) / 100)"
    events = spark.range(60_000).selectExpr(
        "cast(id as int) as person_id",
        "'Hall' as organization",
        f"inline(array(struct({start} as ts, -1 as direction), struct(date_trunc('second', {start} + {length})::timestamp_ntz as ts, 1 as direction)))",
    )
    rows = visit_length_percentiles(monthly_visit_lengths(events)).collect()
    assert_percentiles_hold(rows, organization_visits(events).collect())
