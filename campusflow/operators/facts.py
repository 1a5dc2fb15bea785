"""Fact tables derived from typed log events, and their de-duplication.

Attendance facts keep the year, the badge, the hour of day times the
direction (``signed_hour``) and the direction.  Publication facts keep the
year, the author text and the publication id.  The day, minutes, seconds and
organisation are dropped *before* de-duplication, so the same entry hour on
two days of one year is one fact: the yearly hours figure built from these
facts is a sum of distinct signed hours, not elapsed time.

De-duplication is a hash aggregate on all fact columns.  Spark combines
map-side before the shuffle, so a badge that fills a large share of the log
(a shared visitor badge) shrinks to at most a few dozen rows per task before
anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _line_id(events: DataFrame) -> list[str]:
    """``line_id`` when the events carry it (stored logs do, bare text lines do not)."""
    return ["line_id"] if "line_id" in events.columns else []


def attendance_fact_columns() -> dict[str, Column]:
    """year, person_id, signed_hour, direction over typed attendance columns.

    ``signed_hour`` is the hour of day (0-23) times the direction.  A product
    outside the 32-bit range fails the job whatever the session's ANSI
    setting.
    """
    product = F.hour("ts").cast("long") * F.col("direction").cast("long")
    signed_hour = F.when(product.between(INT_MIN, INT_MAX), product.cast("int")).otherwise(
        F.raise_error(F.lit("signed hour outside the 32-bit integer range"))
    )
    return {
        "year": F.year("ts"),
        "person_id": F.col("person_id"),
        "signed_hour": signed_hour,
        "direction": F.col("direction"),
    }


def publication_fact_columns() -> dict[str, Column]:
    """year, person_id, publication_id over typed publication columns."""
    return {
        "year": F.year("ts"),
        "person_id": F.col("person_id"),
        "publication_id": F.col("publication_id"),
    }


def attendance_facts(events: DataFrame) -> DataFrame:
    """(line_id, year, person_id, signed_hour, direction) per typed attendance event."""
    columns = [c.alias(name) for name, c in attendance_fact_columns().items()]
    return events.select(*_line_id(events), *columns)


def publication_facts(events: DataFrame) -> DataFrame:
    """(line_id, year, person_id, publication_id) per typed authorship event."""
    columns = [c.alias(name) for name, c in publication_fact_columns().items()]
    return events.select(*_line_id(events), *columns)


def distinct_attendance(facts: DataFrame) -> DataFrame:
    """Distinct (year, person_id, signed_hour, direction) attendance facts."""
    return facts.select("year", "person_id", "signed_hour", "direction").distinct()


def distinct_publications(facts: DataFrame) -> DataFrame:
    """Distinct (year, person_id, publication_id) facts; texts compare exactly."""
    return facts.select("year", "person_id", "publication_id").distinct()
