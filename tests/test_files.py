"""Text report files, the batch job's arguments, and reading raw text logs.

Ids and names here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from campusflow.plans.batch_job import UsageError, run_report
from campusflow.sources.report_files import read_report, read_report_lines, write_report
from campusflow.sources.tables import read_log
from helpers import report_rows

REPORT = [
    (2020, "11111111", 1, 5),
    (2021, "a, b", 2, -3),
    (2022, "", 0, 0),
    (2023, "x]y", 1, 1),
    (2024, "p\rq", 1, 0),
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="campusflow-test-")


def test_text_round_trip(spark):
    folder = os.path.join(scratch(), "out")
    report = spark.createDataFrame(REPORT, "year int, person_id string, count_pub long, hours long")
    write_report(report, folder)
    lines = sorted(r["value"] for r in read_report_lines(spark, folder).collect())
    assert lines == [
        "[2020,11111111,1,5]",
        "[2021,a, b,2,-3]",
        "[2022,,0,0]",
        "[2023,x]y,1,1]",
        "[2024,p\rq,1,0]",
    ]
    assert report_rows(read_report(spark, folder)) == sorted(REPORT)
    with pytest.raises(Exception):
        write_report(report, folder)


def write_text(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    return path


def test_batch_job(spark):
    folder = scratch()
    attendance = write_text(folder, "a", ["2020-04-29 08:00:00|U|11111111|-1", "2020-04-29 13:00:00|U|11111111|1"])
    publications = write_text(folder, "p", ["2020-05-30 14:02:40|U|11111111|6666666"])
    out = os.path.join(folder, "out")
    with pytest.raises(UsageError):
        run_report(spark, [attendance, publications])
    assert not os.path.exists(out)
    lines = run_report(spark, [attendance, publications, out, "ignored"]).collect()
    assert [r["value"] for r in lines] == ["[2020,11111111,1,5]"]
    with pytest.raises(Exception):
        run_report(spark, [attendance, publications, out])
    assert [r["value"] for r in read_report_lines(spark, out).collect()] == ["[2020,11111111,1,5]"]


def test_log_scan_breaks(spark):
    folder = scratch()
    path = os.path.join(folder, "log")
    os.makedirs(path)
    with open(os.path.join(path, "one.txt"), "w", newline="") as handle:
        handle.write("a\n" + "b\n\n" + "c\r\n" + "d\re\n" + "\n")
    with open(os.path.join(path, "two.txt"), "w", newline="") as handle:
        handle.write("f\n")
    whole = sorted(r["value"] for r in read_log(spark, path).collect())
    assert whole == sorted(["a", "b", "", "c", "d", "e", "", "f"])
    single = sorted(r["value"] for r in read_log(spark, os.path.join(path, "two.txt")).collect())
    assert single == ["f"]


def test_batch_job_command_line_usage(capsys):
    from campusflow.plans import batch_job

    assert batch_job.main(["only-one-path"]) == 2
    assert "usage" in capsys.readouterr().err


def test_table_job_command_line(spark, capsys):
    from campusflow.plans import table_jobs
    from helpers import data_dir

    assert "yearly_hours" in table_jobs.job_names()
    assert "main" not in table_jobs.job_names()
    assert table_jobs.main(["no_such_job", "x", "y"]) == 2
    assert "jobs:" in capsys.readouterr().err
    out = os.path.join(scratch(), "hours")
    assert table_jobs.main(["yearly_hours", data_dir("sf0.001"), out]) == 0
    stored = spark.read.parquet(out)
    assert sorted(map(tuple, stored.collect())) == sorted(
        map(tuple, table_jobs.yearly_hours(spark, data_dir("sf0.001")).collect())
    )
