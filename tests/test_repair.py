"""Malformed lines that are put right, and those that stay as they are."""

from __future__ import annotations

import os
import tempfile

import pytest

from campusflow.operators.parsing import invalid_lines
from campusflow.plans.repair import repair_quarantine, repaired_lines
from campusflow.plans.report import quarantined_report
from helpers import log_table, report_rows

# Made-up faults: (line, what it should read, or None).
ATTENDANCE_CASES = [
    ("2023-3-1 9:05:00|North|7|-1", "2023-03-01 09:05:00|North|7|-1"),
    (" 2023-03-01T09:05:00.250 |North| ٧ |\t+1", "2023-03-01 09:05:00|North|7|1"),
    ("2023-02-30T24:00:00|North|\U0001d7d5|1", "2023-03-01 00:00:00|North|7|1"),
    ("2023-03-01 09:05:00|North [new\nwing]|7|-1|gate||", "2023-03-01 09:05:00|North |7|-1|gate"),
    ("[2] [x]2023-03-01 09:05:00|North|7|-1\n", "2023-03-01 09:05:00|North|7|-1"),
    ("2023-03-01 09:05:00|North [annex|7|-1", None),
    ("2023-03-01 9:5:00|North|7|-1", None),
    ("2023-13-01 09:05:00|North|7|-1", None),
    ("9999-12-31T24:00:00|North|7|-1", None),
    ("2023-03-01 09:05:00|North|7.0|-1", None),
    ("2023-03-01 09:05:00|North|7 7|-1", None),
    ("2023-03-01 09:05:00|North| 2147483648|-1", None),
    ("2023-03-01 09:05:00Z|North|7|-1", None),
    ("", None),
    ("|||", None),
]
PUBLICATION_CASES = [("2023-3-1 10:00:00|North| ٧|p 1 ", "2023-03-01 10:00:00|North| ٧|p 1 "), ("never|North|7|p", None)]


def test_each_allowance_and_nothing_else(spark):
    logs = [log_table(spark, [line for line, _ in cases], start) for cases, start in ((ATTENDANCE_CASES, 0), (PUBLICATION_CASES, 100))]
    malformed = invalid_lines(*logs)
    got = {r["line"]: r["repaired"] for r in repaired_lines(malformed).collect()}
    assert got == dict(ATTENDANCE_CASES + PUBLICATION_CASES)
    # What was repaired passes every check.
    again = repaired_lines(malformed).where("repaired is not null").selectExpr("line_id", "repaired as line")
    assert invalid_lines(again.where("line_id < 100"), again.where("line_id >= 100")).isEmpty()


def test_the_report_counts_repaired_lines(spark):
    good = ["2023-03-01 17:00:00|North|7|1"]
    attendance = log_table(spark, good + [line for line, _ in ATTENDANCE_CASES])
    publications = log_table(spark, [line for line, _ in PUBLICATION_CASES], 100)
    target = os.path.join(tempfile.mkdtemp(), "repair")
    repaired = repair_quarantine(attendance, publications, target)
    assert repaired.count() == 6
    right = [
        log_table(spark, lines + [r for _, r in cases if r])
        for lines, cases in ((good, ATTENDANCE_CASES), ([], PUBLICATION_CASES))
    ]
    assert report_rows(spark.read.parquet(f"{target}/report")) == report_rows(quarantined_report(*right).report)
    left = {r["line"] for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert left == {line for line, r in ATTENDANCE_CASES + PUBLICATION_CASES if r is None}
    with pytest.raises(Exception, match="(?i)exists"):
        repair_quarantine(attendance, publications, target)
