"""Read malformed lines again where their meaning is beyond doubt, so that the report counts them.

A line is repaired only by these allowances:

* a closed remark in square brackets goes, and no longer cuts the line;
* the time may have white space around it, one-digit months, days and hours,
  a ``T`` before the hour and a fraction of a second, which is dropped;
* badge and direction of an attendance line may have white space around them
  and decimal digits of any script.

Everything else must read as in any other line; what does not stays malformed.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import parse_local_time, strict_int
from campusflow.operators.parsing import ATTENDANCE, PUBLICATION, invalid_lines, keep_rows, with_fields
from campusflow.plans.report import readable_events, report_from_events

LOOSE_TIME = (
    r"(?U)^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?\s*\z"
)


@lru_cache(maxsize=1)
def _digits() -> tuple[str, str]:
    """Every decimal digit beyond ASCII, and the plain digit of the same value at the same place."""
    found = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(found), "".join(str(unicodedata.decimal(c)) for c in found)


def loose_time(text: Column) -> Column:
    """The time of a field written with the allowances above, or null."""
    parts = [F.lpad(F.regexp_extract(text, LOOSE_TIME, group), 4 if group == 1 else 2, "0") for group in range(1, 7)]
    strict = F.concat(F.concat_ws("-", *parts[:3]), F.lit(" "), F.concat_ws(":", *parts[3:]))
    return F.when(text.rlike(LOOSE_TIME), parse_local_time(strict))


def loose_int(text: Column) -> Column:
    """The 32-bit integer of a field written with the allowances above, or null."""
    return strict_int(F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), *_digits()))


def repaired_lines(malformed: DataFrame) -> DataFrame:
    """``malformed`` (log, line_id, line, reason) with ``repaired``, the line as it should read, or null.

    A repaired line has plain numbers and a plain time, and its other fields as they were.
    """
    read = with_fields(malformed.withColumn("_open", F.regexp_replace("line", r"\[[^\]]*\]", "")), "_open").select(
        *malformed.columns,
        "fields",
        loose_time(F.get("fields", F.lit(0))).alias("_ts"),
        loose_int(F.get("fields", F.lit(2))).alias("_badge"),
        loose_int(F.get("fields", F.lit(3))).alias("_direction"),
    )
    attendance = F.col("log") == ATTENDANCE
    # Midnight after the last day of 9999 has no four-digit year.
    passes = (F.size("fields") >= 4) & (F.year("_ts") <= 9999)
    numbers_pass = ~attendance | (F.col("_badge").isNotNull() & F.col("_direction").isNotNull())
    plain = F.concat(
        F.array(F.col("_ts").cast("string"), F.get("fields", F.lit(1))),
        F.when(attendance, F.array(F.col("_badge").cast("string"), F.col("_direction").cast("string"))).otherwise(
            F.slice("fields", 3, 2)
        ),
        F.slice("fields", F.lit(5), F.greatest(F.size("fields") - 4, F.lit(0))),
    )
    result = read.select(*malformed.columns, F.when(passes & numbers_pass, F.array_join(plain, "|")).alias("repaired"))
    # Keeps every row, and keeps callers' filters from being evaluated inside the parse.
    return keep_rows(result, F.lit(True), result.columns)


def repair_quarantine(attendance_log: DataFrame, publication_log: DataFrame, target: str) -> DataFrame:
    """(log, line_id, reason, repaired): every malformed line that could be repaired.

    Writes three tables in the new folder ``target``: ``malformed`` with the
    outcome for each malformed line, ``quarantine`` with those that stay so,
    and ``report``, the yearly report over readable and repaired lines.
    """
    spark = attendance_log.sparkSession
    repaired_lines(invalid_lines(attendance_log, publication_log)).write.parquet(f"{target}/malformed")
    outcome = spark.read.parquet(f"{target}/malformed")
    outcome.where("repaired is null").drop("repaired").write.parquet(f"{target}/quarantine")
    repaired = outcome.where("repaired is not null").select("log", "line_id", "reason", "repaired")
    events = [
        readable_events(log.select("line"), kind).unionByName(
            readable_events(repaired.where(F.col("log") == kind).select("repaired"), kind, "repaired")
        )
        for log, kind in ((attendance_log, ATTENDANCE), (publication_log, PUBLICATION))
    ]
    report_from_events(*events).write.parquet(f"{target}/report")
    return repaired
