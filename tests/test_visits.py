"""Visit pairing against a brute-force pairing in plain Python.

Badges, times and directions here are made up for the tests.
"""

from __future__ import annotations

import os

import datetime as dt
import random
from collections import defaultdict

from campusflow.operators.parsing import parse_attendance
from campusflow.operators.visits import organization_visits, paired_visit_hours, visits_per_organization
from helpers import data_dir, log_table


def brute_force(events):
    """(year, person) -> (visits, hours, unpaired) by walking each badge's events in order."""
    by_person = defaultdict(set)
    for person, ts, direction in events:
        if direction in (-1, 1):
            by_person[person].add((ts, direction))
    totals = defaultdict(lambda: [0, 0.0, 0])
    for person, moves in by_person.items():
        ordered = sorted(moves)
        i = 0
        while i < len(ordered):
            ts, direction = ordered[i]
            if direction == -1 and i + 1 < len(ordered) and ordered[i + 1][1] == 1:
                totals[(ts.year, person)][0] += 1
                totals[(ts.year, person)][1] += (ordered[i + 1][0] - ts).total_seconds() / 3600
                totals[(ordered[i + 1][0].year, person)]  # an exit year row only if it has more
                i += 2
            else:
                totals[(ts.year, person)][2] += 1
                i += 1
    return {
        key: (v[0], round(v[1], 6), v[2]) for key, v in totals.items() if v[0] > 0 or v[2] > 0
    }


def render(person, ts, direction):
    return f"{ts:%Y-%m-%d %H:%M:%S}|Org|{person}|{direction}"


def run(spark, events):
    lines = [render(*e) for e in events]
    rows = paired_visit_hours(parse_attendance(log_table(spark, lines))).collect()
    return {
        (r["year"], r["person_id"]): (r["visits"], round(r["hours"], 6), r["unpaired_events"])
        for r in rows
    }


def test_hand_cases(spark):
    t = dt.datetime
    events = [
        (7, t(2021, 3, 1, 9), -1), (7, t(2021, 3, 1, 17), 1),          # one visit
        (7, t(2021, 3, 2, 22), -1), (7, t(2021, 3, 3, 6), 1),          # overnight
        (8, t(2020, 12, 31, 22), -1), (8, t(2021, 1, 1, 6), 1),        # across New Year
        (9, t(2021, 5, 1, 9), 1), (9, t(2021, 5, 1, 9), -1),           # same second: entry first
        (9, t(2021, 5, 1, 9), -1),                                     # repeated line
        (10, t(2021, 5, 1, 9), -1), (10, t(2021, 5, 1, 10), -1),       # two entries
        (10, t(2021, 5, 1, 11), 1), (10, t(2021, 5, 1, 12), 2),        # direction 2 ignored
    ]
    got = run(spark, events)
    assert got == brute_force(events)
    assert got[(2020, 8)] == (1, 8.0, 0)
    assert (2021, 8) not in got
    assert got[(2021, 9)] == (1, 0.0, 0)
    assert got[(2021, 10)] == (1, 1.0, 1)


def test_random_against_brute_force(spark):
    rng = random.Random(11)
    start = dt.datetime(2021, 12, 25)
    events = [
        (rng.choice([1, 2, 3, 1000007]), start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 14)),
         rng.choice([-1, 1, 1, -1, 2]))
        for _ in range(600)
    ]
    assert run(spark, events) == brute_force(events)


def test_visits_read_the_log_once(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "attendance_log.parquet"))
    visits = paired_visit_hours(parse_attendance(log))
    visits.collect()
    plan = visits._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_organizations_are_grouped_by_normalized_name(spark):
    lines = [
        "2023-12-31 22:00:00| North Lab |5|-1",
        "2024-01-01 01:00:00|South Lab|5|1",
        "2023-03-01 08:00:00|NORTH LAB|6|-1",
        "2023-03-01 08:00:00|Zoo|6|-1",
        "2023-03-01 08:30:00||6|1",
        "2023-03-02 08:00:00|\u3000|6|-1",
        "2023-03-02 09:00:00|Zoo|6|1",
        "2023-03-03 09:00:00|Zoo|6|-1",
    ]
    rows = visits_per_organization(parse_attendance(log_table(spark, lines))).collect()
    assert sorted(map(tuple, rows)) == [(2023, "", 1, 1.0), (2023, "north lab", 2, 3.5)]


def test_visits_are_spread_over_all_partitions(spark):
    events = spark.range(2000).selectExpr(
        "int(id div 2) AS person_id", "timestamp_ntz '2024-01-05 09:00:00' + make_interval(0, 0, 0, 0, id % 2) AS ts",
        "'North' AS organization", "int(if(id % 2 = 0, -1, 1)) AS direction",
    )
    for apart in (False, True):
        visits = organization_visits(events, apart)
        assert visits.count() == 1000
        # Spark never joins partitions whose number is given.
        assert "REPARTITION_BY_NUM" in visits._jdf.queryExecution().executedPlan().toString()
