"""The report as plain text: one ``[year,person,count,hours]`` line per row.

This is the file format of the batch job's output.  The writer adds no
header, spaces or quotes; the reader parses the lines back, taking year,
count and hours from the first and last two comma-separated numbers so
that an author text holding a comma survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# [year,person_id,count_pub,hours]; person_id may itself hold commas.
REPORT_LINE_PATTERN = r"(?s)^\[(-?[0-9]+),(.*),(-?[0-9]+),(-?[0-9]+)\]\z"


def format_report_lines(report: DataFrame) -> DataFrame:
    """(value): each report row as ``[year,person_id,count_pub,hours]``."""
    return report.select(
        F.concat(
            F.lit("["),
            F.concat_ws(
                ",",
                F.col("year").cast("string"),
                F.col("person_id"),
                F.col("count_pub").cast("string"),
                F.col("hours").cast("string"),
            ),
            F.lit("]"),
        ).alias("value")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Save a report as text part files in a new folder; an existing folder is an error."""
    format_report_lines(report).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value): the saved report lines, split at newlines only."""
    return spark.read.option("lineSep", "\n").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(year, person_id, count_pub, hours) parsed back from a saved text report."""
    value = F.col("value")
    lines = read_report_lines(spark, path).select(
        F.when(value.rlike(REPORT_LINE_PATTERN), value)
        .otherwise(F.raise_error(F.concat(F.lit("not a report line: "), value)))
        .alias("value")
    )
    return lines.select(
        F.regexp_extract(value, REPORT_LINE_PATTERN, 1).cast("int").alias("year"),
        F.regexp_extract(value, REPORT_LINE_PATTERN, 2).alias("person_id"),
        F.regexp_extract(value, REPORT_LINE_PATTERN, 3).cast("long").alias("count_pub"),
        F.regexp_extract(value, REPORT_LINE_PATTERN, 4).cast("long").alias("hours"),
    )
