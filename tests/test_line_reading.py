"""Reading single raw lines: normalisation, fields, times, strict integers, reasons.

The lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.functions.lines import normalize_line, parse_local_time, split_fields, strict_int
from campusflow.operators.facts import attendance_facts, publication_facts
from campusflow.operators.parsing import invalid_lines, parse_attendance, parse_publications
from helpers import log_table

LINE_CASES = [
    ("attendance", "2021-03-01 09:00:00|U|+007|-1", (2021, 7, -9, -1)),
    ("attendance", "2021-02-30 09:00:00|U|7|1", (2021, 7, 9, 1)),
    ("attendance", "2020-12-31 24:00:00|U|7|1", (2021, 7, 0, 1)),
    ("attendance", "2021-03-01 09:00:00||7|1|extra", (2021, 7, 9, 1)),
    ("publication", "2021-03-01 09:00:00|U|7|X[2]", (2021, "7", "X")),
    ("publication", "2021-03-01 09:00:00|U||X", (2021, "", "X")),
    ("attendance", "", "field_count"),
    ("publication", "2021-03-01 09:00:00|U|7|", "field_count"),
    ("attendance", "2021-03-01 09:00:00|U [north]|7|1", "field_count"),
    ("attendance", "2021-3-1 9:00:00|U|7|1", "timestamp"),
    ("attendance", "2021-03-01|U|7|1", "timestamp"),
    ("attendance", "2021-03-32 09:00:00|U|7|1", "timestamp"),
    ("attendance", "2021-03-01 24:00:01|U|7|1", "timestamp"),
    ("attendance", "0000-03-01 09:00:00|U|7|1", "timestamp"),
    ("attendance", "2021-03-01 09:00:00|U| 7|1", "person_id"),
    ("attendance", "2021-03-01 09:00:00|U|2147483648|1", "person_id"),
    ("attendance", "2021-03-01 09:00:00|U|7|out", "direction"),
    ("attendance", "2021-03-01 09:00:00\r|U|7|1", "timestamp"),
    ("attendance", "2021-03-01 09:00:00|U|٧|1", "person_id"),
    ("attendance", "2021-03-01 09:00:00|U|7|1\r", "direction"),
    ("publication", "2021-03-01 09:00:00|U|7|X\r", (2021, "7", "X\r")),
    ("attendance", "|||", "field_count"),
]


@pytest.mark.parametrize("kind,line,expected", LINE_CASES)
def test_line_case(spark, kind, line, expected):
    table = log_table(spark, [line])
    empty = log_table(spark, [])
    if kind == "attendance":
        bad = invalid_lines(table, empty).collect()
        facts = attendance_facts(parse_attendance(table)).collect()
        got = tuple(facts[0])[1:] if facts else None
    else:
        bad = invalid_lines(empty, table).collect()
        facts = publication_facts(parse_publications(table)).collect()
        got = tuple(facts[0])[1:] if facts else None
    if isinstance(expected, str):
        assert [r["reason"] for r in bad] == [expected]
        assert got is None
        assert bad[0]["line"] == line
    else:
        assert bad == []
        assert got == expected


def test_normalize_and_split(spark):
    texts = ["a\n\nb\n\n", "\n\n", "|||", "a||b|", "a", "", "x[y]z", "p]q", "a\r\n", "|a"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    n = normalize_line(F.col("line"))
    rows = df.select(n.alias("n"), normalize_line(n).alias("nn"), split_fields(n).alias("f")).collect()
    assert [r["n"] for r in rows] == ["a, , b", "", "|||", "a||b|", "a", "", "x", "p", "a\r", "|a"]
    assert all(r["n"] == r["nn"] for r in rows)
    assert [r["f"] for r in rows] == [
        ["a, , b"], [""], [], ["a", "", "b"], ["a"], [""], ["x"], ["p"], ["a\r"], ["", "a"],
    ]


def test_time_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2024-02-30 24:00:00",)], "t string")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
        assert got == [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2024, 3, 1, 0, 0)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_strict_int_edges(spark):
    texts = ["+007", "-0", "2147483647", "-2147483648", "2147483648", "1.0", " 7", "7 ", "+-1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [7, 0, 2147483647, -2147483648, None, None, None, None, None, None, None]


def test_signed_hour_overflow_fails(spark):
    table = log_table(spark, ["2021-03-01 09:00:00|U|7|2147483647"])
    with pytest.raises(Exception) as failure:
        attendance_facts(parse_attendance(table)).collect()
    assert "32-bit" in str(failure.value)
