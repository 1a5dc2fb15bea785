"""Plan shape of the report: pruned scans, no Python, no single-partition step, laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusflow.operators.parsing import classify_lines, is_readable, keep_rows
from campusflow.plans.report import quarantined_report
from helpers import data_dir, report_rows


def logs(spark, scale="sf0.01"):
    folder = data_dir(scale)
    return (
        spark.read.parquet(f"{folder}/attendance_log.parquet"),
        spark.read.parquet(f"{folder}/publication_log.parquet"),
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark):
    attendance, publications = logs(spark)
    plan = physical_plan(quarantined_report(attendance, publications).report)
    assert "ReadSchema: struct<line:string>" in plan
    assert "landed_file" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_parse_runs_once_per_row(spark):
    attendance, _ = logs(spark)
    kept = keep_rows(classify_lines(attendance, "attendance"), is_readable(), ["ts"])
    plan = physical_plan(kept)
    assert plan.count("regexp_extract(") == 1


def test_report_laws(spark):
    attendance, publications = logs(spark, "odd")
    base = report_rows(quarantined_report(attendance, publications).report)
    shuffled = quarantined_report(
        attendance.unionByName(attendance).repartition(5), publications.orderBy(F.rand(3))
    ).report
    assert report_rows(shuffled) == base
    renamed = attendance.withColumn(
        "line", F.regexp_replace("line", r"^([^|]*)\|[^|\[\]\n]*\|", "$1|Some Other Org|")
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert report_rows(quarantined_report(renamed, publications).report) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
