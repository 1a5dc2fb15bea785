"""The yearly report on small hand-made logs: three worked examples and edge cases.

Names, organisations and ids in these lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from campusflow.plans.report import quarantined_report, yearly_report
from helpers import log_table, report_rows

ENTRY_2022 = "2022-09-12 07:40:00|Harbour Lab|4180027|-1\n"
EXIT_2022 = "2022-09-12 16:10:00|Harbour Lab|4180027|1\n"
PAPER_2022 = "2022-10-02 18:30:00|Harbour Lab|4180027|710000077\n"
ONE_VISIT = [ENTRY_2022, EXIT_2022]


def run(spark, attendance, publications):
    return report_rows(yearly_report(log_table(spark, attendance), log_table(spark, publications)))


def test_one_visit_one_publication(spark):
    assert run(spark, ONE_VISIT, [PAPER_2022]) == [(2022, "4180027", 1, 9)]


def test_exact_duplicates_count_once(spark):
    assert run(spark, ONE_VISIT * 2, [PAPER_2022] * 2) == [(2022, "4180027", 1, 9)]


def test_two_years_all_join_outcomes(spark):
    entry_at_midnight = "2023-02-06 00:15:00|Harbour Lab|4180027|-1\n"
    attendance = [
        "2023-10-19 20:45:00|Hill Library|5290016|1\n",
        "2023-10-19 06:05:00|Hill Library|5290016|-1\n",
        *ONE_VISIT,
        entry_at_midnight,
        "2023-02-06 11:30:00|Harbour Lab|4180027|1\n",
    ]
    publications = [
        "2023-03-21 10:00:05|Harbour Lab|4180027|710000391\n",
        "2022-11-03 09:20:00|Hill Library|6300442|710000118\n",
        "2022-12-14 15:05:10|Hill Library|6300442|710000254\n",
    ]
    assert run(spark, attendance, publications) == [
        (2022, "4180027", 0, 9),
        (2022, "6300442", 2, 0),
        (2023, "4180027", 1, 11),
        (2023, "5290016", 0, 14),
    ]


def att(date_time: str, flag: str, person: str = "7") -> str:
    return f"{date_time}:00|U|{person}|{flag}"


def pub(date: str, person: str, publication: str) -> str:
    return f"{date} 10:00:00|U|{person}|{publication}"


@pytest.mark.parametrize(
    "attendance,publications,expected",
    [
        # identical days collapse after the day is dropped
        ([att("2021-03-01 09:00", "-1"), att("2021-03-01 17:00", "1"),
          att("2021-03-02 09:00", "-1"), att("2021-03-02 17:00", "1")], [], [(2021, "7", 0, 8)]),
        # a shared entry hour inflates the total
        ([att("2021-03-01 09:00", "-1"), att("2021-03-01 17:00", "1"),
          att("2021-03-02 09:00", "-1"), att("2021-03-02 18:00", "1")], [], [(2021, "7", 0, 26)]),
        # overnight visits are negative
        ([att("2021-03-01 22:00", "-1"), att("2021-03-02 06:00", "1")], [], [(2021, "7", 0, -16)]),
        # a visit across New Year splits into two years
        ([att("2020-12-31 22:00", "-1"), att("2021-01-01 06:00", "1")], [],
         [(2020, "7", 0, -22), (2021, "7", 0, 6)]),
        # minutes are ignored
        ([att("2021-03-01 08:59", "-1"), att("2021-03-01 09:01", "1")], [], [(2021, "7", 0, 1)]),
        # an entry with no exit
        ([att("2021-03-01 09:00", "-1")], [], [(2021, "7", 0, -9)]),
        # one publication id counts once per author and year
        ([], [pub("2021-03-01", "7", "X"), pub("2021-06-01", "7", "X"),
              pub("2022-03-01", "7", "X"), pub("2021-03-01", "8", "X")],
         [(2021, "7", 1, 0), (2021, "8", 1, 0), (2022, "7", 1, 0)]),
        # a padded author id repeats the badge's row
        ([att("2021-03-01 09:00", "-1"), att("2021-03-01 17:00", "1")],
         [pub("2021-03-01", "7", "X"), pub("2021-03-01", "007", "Y")],
         [(2021, "7", 1, 8), (2021, "7", 1, 8)]),
        # a non-numeric author stays unmatched
        ([att("2021-03-01 09:00", "-1"), att("2021-03-01 17:00", "1")],
         [pub("2021-03-01", "abc", "X")], [(2021, "7", 0, 8), (2021, "abc", 1, 0)]),
        # both logs empty
        ([], [], []),
        # the flag is a multiplier
        ([att("2021-03-01 09:00", "2"), att("2021-03-01 17:00", "0")], [], [(2021, "7", 0, 18)]),
    ],
    ids=["same-days", "shared-hour", "overnight", "new-year", "minutes", "no-exit",
         "once-per-year", "padded-id", "text-author", "empty", "multiplier"],
)
def test_edge_cases(spark, attendance, publications, expected):
    assert run(spark, attendance, publications) == expected


def test_malformed_line_fails_the_job(spark):
    report = yearly_report(
        log_table(spark, [ENTRY_2022, "2021-03-01 09:00:00|U|7|out"]), log_table(spark, [PAPER_2022])
    )
    with pytest.raises((PySparkException, Py4JJavaError)) as failure:
        report.collect()
    assert "malformed attendance line" in str(failure.value)


def test_malformed_line_fails_even_when_counting(spark):
    report = yearly_report(log_table(spark, ONE_VISIT), log_table(spark, ["", PAPER_2022]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        report.count()


def test_quarantine_sets_bad_lines_aside(spark):
    attendance = log_table(spark, [*ONE_VISIT, "2021-03-01 09:00:00|U|7|out", "never|U|7|1"])
    publications = log_table(spark, [PAPER_2022, "2022-10-02 18:30:00|U|7"], start_id=100)
    result = quarantined_report(attendance, publications)
    assert report_rows(result.report) == [(2022, "4180027", 1, 9)]
    quarantine = sorted((r["log"], r["line_id"], r["reason"]) for r in result.quarantine.collect())
    assert quarantine == [
        ("attendance", 2, "direction"),
        ("attendance", 3, "timestamp"),
        ("publication", 101, "field_count"),
    ]
