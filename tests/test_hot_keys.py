"""Inputs where one badge holds a third of all rows, and roster listing checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from campusflow.operators.parsing import parse_attendance
from campusflow.operators.quality import roster_duplicates
from campusflow.operators.visits import paired_visit_hours
from campusflow.plans.report import quarantined_report
from helpers import log_table, report_rows
from test_visits import brute_force


def hot_log(seed: int = 5, rows: int = 3000):
    rng = random.Random(seed)
    start = dt.datetime(2022, 12, 20)
    events = []
    for i in range(rows):
        person = 1000007 if i % 3 == 0 else rng.randrange(1, 60)
        ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))
        events.append((person, ts, rng.choice([-1, 1])))
    return events


def expected_report(events):
    distinct = {(ts.year, p, ts.hour * d, d) for p, ts, d in events}
    hours = {}
    for year, person, signed, _ in distinct:
        hours[(year, person)] = hours.get((year, person), 0) + signed
    return sorted((year, str(person), 0, value) for (year, person), value in hours.items())


def test_hot_badge_report_and_visits(spark):
    events = hot_log()
    lines = [f"{ts:%Y-%m-%d %H:%M:%S}|Org|{p}|{d}" for p, ts, d in events]
    table = log_table(spark, lines).repartition(7)
    report = quarantined_report(table, log_table(spark, []))
    assert report_rows(report.report) == expected_report(events)
    visits = paired_visit_hours(parse_attendance(table)).collect()
    got = {
        (r["year"], r["person_id"]): (r["visits"], round(r["hours"], 6), r["unpaired_events"])
        for r in visits
    }
    assert got == brute_force(events)


def test_roster_duplicates(spark):
    rows = [
        (7, "North Campus", "staff"),
        (7, "  north campus ", "staff"),
        (8, "North Campus", "staff"),
        (8, "East Campus", "student"),
        (9, None, None),
        (9, None, "guest"),
        (10, "West Campus", "guest"),
    ]
    roster = spark.createDataFrame(rows, "person_id int, organization string, badge_kind string")
    got = sorted(tuple(r) for r in roster_duplicates(roster).collect())
    assert got == [(7, 2, 1, 1), (8, 2, 2, 2), (9, 2, 0, 1)]
