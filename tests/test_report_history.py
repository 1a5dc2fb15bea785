"""Versions of report rows against whole reports over the lines landed by a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campusflow.operators.history import landed_day, report_history
from campusflow.plans.report import quarantined_report
from helpers import data_dir, report_rows

LOG = "line_id long, landed_at timestamp, line string"


def landed(spark, lines: list[tuple[int, str]]):
    """A log whose lines land at noon (UTC) of the given days of January 2024."""
    rows = [(i, dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc), line) for i, (day, line) in enumerate(lines)]
    return spark.createDataFrame(rows, LOG)


def test_rows_valid_on_a_day_are_that_days_report(spark):
    logs = [spark.read.parquet(f"{data_dir('sf0.001')}/{name}_log.parquet") for name in ("attendance", "publication")]
    versions = report_history(*logs).cache()
    first, last = logs[0].agg(F.min(landed_day(F.col("landed_at"))), F.max(landed_day(F.col("landed_at")))).first()
    for day in (first, first + (last - first) / 3, first + (last - first) / 2, last):
        valid = versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        expected = quarantined_report(*[log.where(landed_day(F.col("landed_at")) <= day) for log in logs]).report
        assert report_rows(valid) == report_rows(expected)
    assert report_rows(versions.where("valid_to is null")) == report_rows(quarantined_report(*logs).report)


def test_a_badge_meets_its_author_texts(spark):
    attendance = landed(
        spark,
        [
            (2, "2024-01-01 09:00:00|A|7|-1"),
            (3, "2024-01-01 09:30:00|A|7|-1"),  # the same hour: nothing changes
            (4, "2024-01-01 09:00:00|A|7|1"),
            (5, "2024-01-01 10:00:00|A|7|1"),
            (6, "2024-01-01 10:00:00|A|7|-1"),  # back to the value of day 4
            (9, "no line"),
        ],
    )
    publications = landed(spark, [(1, "2024-01-01 00:00:00|A|008|p"), (5, "2024-01-02 00:00:00|A|007|p"), (8, "2024-01-02 00:00:00|A|007|p")])
    got = {
        (r["person_id"], r["author_text"], r["count_pub"], r["hours"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in report_history(attendance, publications).collect()
    }
    assert got == {
        ("008", "008", 1, 0, 1, None),
        ("7", None, 0, -9, 2, 4),
        ("7", None, 0, 0, 4, 5),
        ("7", "007", 1, 10, 5, 6),
        ("7", "007", 1, 0, 6, None),
    }


def test_empty_logs_have_no_versions(spark):
    empty = spark.createDataFrame([], LOG)
    assert report_history(empty, empty).isEmpty()
