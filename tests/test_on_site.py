"""The live list over streams in several orders, with late and repeated lines, and a stop in between."""

from __future__ import annotations

import os

import pytest

from campusflow.operators import duckdb_sql as sql
from campusflow.operators.parsing import parse_attendance
from campusflow.streaming.landing import stream_table
from campusflow.streaming.on_site import people_on_site, read_on_site_list, start_on_site_list
from helpers import data_dir, duck_for, rows_of_duck, rows_of_spark

SCHEMA = "line_id long, line string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_list_matches_sql(spark, scale):
    log = spark.read.parquet(f"{data_dir(scale)}/attendance_log.parquet")
    assert rows_of_spark(people_on_site(parse_attendance(log))) == rows_of_duck(duck_for(scale), sql.PEOPLE_ON_SITE_SQL)


def feed(spark, folder: str, lines: list[str], start: int) -> None:
    rows = [(start + i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def take(spark, work: str, files: int) -> dict[int, tuple[str, str]]:
    stream = stream_table(spark, f"{work}/feed", spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=files)
    start_on_site_list(stream, f"{work}/list", f"{work}/checkpoint").awaitTermination()
    return {r["person_id"]: (str(r["since"]), r["organization"]) for r in read_on_site_list(spark, f"{work}/list").collect()}


@pytest.mark.parametrize("files", [1, 5])
def test_late_lines_and_a_restart(spark, tmp_path, files):
    work = str(tmp_path)
    assert read_on_site_list(spark, f"{work}/list").isEmpty()
    feed(spark, f"{work}/feed", ["2024-01-05 09:00:00| North |1|-1", "2024-01-05 09:00:00|South|2|-1", "never|x|3|-1"], 0)
    feed(spark, f"{work}/feed", ["2024-01-05 17:00:00|North|1|1", "2024-01-05 09:00:00||4|-1"], 10)
    assert take(spark, work, files) == {2: ("2024-01-05 09:00:00", "south"), 4: ("2024-01-05 09:00:00", "")}
    feed(spark, f"{work}/feed", ["2024-01-04 08:00:00|North|1|-1", "2024-01-05 09:00:00|South|2|-1"], 20)  # late and repeated
    feed(spark, f"{work}/feed", ["2024-01-05 09:00:00|North|2|1", "2024-01-06 08:00:00|north|5|-1"], 30)  # an exit at the same time
    feed(spark, f"{work}/feed", ["2024-01-05 09:00:00|West|4|-1", "2024-01-05 09:00:00|East|4|-1", "2024-01-07 08:00:00|x|5|2"], 40)
    expected = {4: ("2024-01-05 09:00:00", "east"), 5: ("2024-01-06 08:00:00", "north")}
    assert take(spark, work, files) == expected
    assert len([f for f in os.listdir(f"{work}/list") if f.startswith("batch-")]) >= 2
    assert take(spark, work, files) == expected
