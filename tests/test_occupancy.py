"""Peaks and overlapping visits against counts of every second and every pair."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from campusflow.operators.occupancy import badge_conflicts, peak_occupancy

EVENTS = "person_id int, ts timestamp_ntz, organization string, direction int"
START = dt.datetime(2023, 3, 11, 23, 59, 0)


def random_events(seed: int) -> list[tuple]:
    """Few badges and organisations within minutes around two midnights, some events repeated."""
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        moment = START + dt.timedelta(days=rng.randrange(2), seconds=rng.randrange(120))
        rows.append((rng.randrange(9), moment, rng.choice(["North", " north ", "South", "", None]), rng.choice([-1, 1, 2])))
    rows += rng.sample(rows, 30) + [(None, START, "North", -1), (3, None, "North", -1)]
    return rows


def pair_up(rows: list[tuple], apart: bool) -> list[tuple]:
    """(badge, organisation, entered, left) by a walk over each badge's events."""
    names = defaultdict(set)
    for person, ts, name, direction in rows:
        if person is not None and ts is not None and direction in (-1, 1):
            name = (name or "").strip().lower()
            if name or not apart:
                names[(person, name if apart else None, ts, direction)].add(name)
    found, before = [], None
    for person, place, ts, direction in sorted(names, key=lambda k: (k[0], k[1] or "", k[2], k[3])):
        if before and before[:2] == (person, place) and before[3] == -1 and direction == 1 and before[2] < ts:
            found.append((person, min(names[before] - {""}, default=""), before[2], ts))
        before = (person, place, ts, direction)
    return found


def test_peaks_match_a_count_of_every_second(spark):
    for seed in range(3):
        rows = random_events(seed)
        visits, expected = pair_up(rows, apart=False), {}
        for name, day in {(v[1], v[2].date()) for v in visits}:
            seconds = [dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=s) for s in (*range(130), *range(86_340, 86_400))]
            counts = [(sum(v[1] == name and v[2] <= t < v[3] for v in visits), t) for t in seconds]
            peak = max(c for c, _ in counts)
            expected[name, day] = (peak, min(t for c, t in counts if c == peak))
        got = peak_occupancy(spark.createDataFrame(rows, EVENTS).repartition(3)).collect()
        assert {(r["organization"], r["day"]): (r["peak"], r["peak_at"]) for r in got} == expected and len(got) == len(expected)


def test_conflicts_match_a_comparison_of_all_pairs(spark):
    rows = random_events(7) + [(50, START, "North", -1), (50, START + dt.timedelta(days=40), "north", 1)]
    rows += [(50, START + dt.timedelta(days=d), "South", s) for d, s in ((3, -1), (5, 1), (39, -1), (41, 1))]
    visits = pair_up(rows, apart=True)
    expected = {
        (*a, *b[1:], int((min(a[3], b[3]) - max(a[2], b[2])).total_seconds()))
        for a in visits
        for b in visits
        if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]
    }
    got = badge_conflicts(spark.createDataFrame(rows, EVENTS).repartition(3)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_no_events_give_no_rows(spark):
    empty = spark.createDataFrame([], EVENTS)
    assert peak_occupancy(empty).isEmpty() and badge_conflicts(empty).isEmpty()


def shuffles(spark, job) -> int:
    """Shuffles that ``job`` writes for tables too large to broadcast, without reused ones."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        result = job(spark.createDataFrame(random_events(1), EVENTS))
        result.collect()
    finally:
        spark.conf.set(threshold, before)
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"(?<!, )Exchange hashpartitioning", plan))


def test_peaks_shuffle_events_and_visits_once(spark):
    # Events by badge and day, day ends by badge, visits and then peaks by organisation.
    assert shuffles(spark, peak_occupancy) == 4


def test_copies_of_an_event_change_nothing(spark):
    rows = random_events(4)
    once, often = (spark.createDataFrame(r, EVENTS).repartition(3) for r in (rows, rows * 4))
    for job in (peak_occupancy, badge_conflicts):
        assert sorted(map(tuple, job(once).collect())) == sorted(map(tuple, job(often).collect()))


def test_conflicts_shuffle_visits_once(spark):
    # Events by badge, organisation and day, day ends by badge and organisation, visits by badge and day.
    assert shuffles(spark, badge_conflicts) == 3
