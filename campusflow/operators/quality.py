"""Feed-quality checks: line outcomes, re-delivered lines and unlisted badges.

All three are two-level aggregations.  The first level groups on a wide key
(the whole line text, or the badge) so the shuffle spreads evenly even when
one text or badge is very common; map-side combining collapses repeats
before they cross the network.  The second level reduces a handful of
partial counts per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.operators.parsing import (
    ATTENDANCE,
    PUBLICATION,
    classify_lines,
    is_readable,
    keep_rows,
    tag_log,
)


def line_quality_summary(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, outcome, lines, distinct_lines) per log and validation outcome.

    The outcome is the first failing check, or ``ok``.  ``distinct_lines``
    counts different line texts, compared exactly.
    """
    parts = []
    for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log)):
        classified = tag_log(classify_lines(table, kind), kind)
        parts.append(
            keep_rows(
                classified.withColumn("outcome", F.coalesce(F.col("reason"), F.lit("ok"))),
                F.lit(True),
                ["log", "outcome", "line"],
            )
        )
    outcomes = parts[0].unionByName(parts[1])
    per_text = outcomes.groupBy("log", "outcome", "line").agg(F.count(F.lit(1)).alias("_copies"))
    return per_text.groupBy("log", "outcome").agg(
        F.sum("_copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )


def duplicate_lines(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, line, copies, first_landed, last_landed) for line texts held by 2+ rows."""
    rows = tag_log(attendance_log.select("line", "landed_at"), ATTENDANCE).unionByName(
        tag_log(publication_log.select("line", "landed_at"), PUBLICATION)
    )
    return (
        rows.groupBy("log", "line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") >= 2)
    )


def unrostered_people(
    attendance_log: DataFrame, publication_log: DataFrame, roster: DataFrame
) -> DataFrame:
    """(person_id, attendance_lines, publication_lines) for active badges the roster lacks.

    Author texts count under the integer they read as (``007`` is 7); texts
    that are not integers are left out.  Repeated lines count each time.
    The roster side of the anti-join is a plain join input: adaptive
    execution broadcasts it only when its measured size is small.
    """
    badges = keep_rows(classify_lines(attendance_log, ATTENDANCE), is_readable(), ["person_id"])
    attendance = badges.groupBy("person_id").agg(F.count(F.lit(1)).alias("attendance_lines"))
    authors = keep_rows(
        classify_lines(publication_log, PUBLICATION), is_readable(), ["person_id"]
    ).select(strict_int(F.col("person_id")).alias("person_id"))
    publications = (
        authors.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("publication_lines"))
    )
    active = attendance.join(publications, "person_id", "full_outer").select(
        "person_id",
        F.coalesce("attendance_lines", F.lit(0).cast("long")).alias("attendance_lines"),
        F.coalesce("publication_lines", F.lit(0).cast("long")).alias("publication_lines"),
    )
    listed = roster.select("person_id").where(F.col("person_id").isNotNull())
    return active.join(listed, "person_id", "left_anti")


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """(person_id, listings, organizations, kinds) for badges listed more than once.

    ``organizations`` counts distinct organisation names after trimming
    spaces and folding case, so a padded or upper-cased copy of the same
    name is not a conflict; ``kinds`` counts distinct badge kinds.  Nulls are
    not counted as values.  A badge with more than one organisation or kind
    is listed inconsistently; one with a single value of each is a plain
    repeated listing.  Spark de-duplicates (badge, organisation) and
    (badge, kind) map-side before the shuffle, so a badge listed very many
    times costs a few rows per task.
    """
    return (
        roster.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.lower(F.trim(F.col("organization")))).alias("organizations"),
            F.count_distinct("badge_kind").alias("kinds"),
        )
        .where(F.col("listings") > 1)
    )


SECONDS_PER_DAY = 86400


def landing_delays(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, delay_days, lines): how many whole days readable lines land after their event.

    ``delay_days`` is the UTC calendar day of ``landed_at`` minus the
    calendar day of the line's own (zone-less) event time, both counted in
    days since 1970-01-01, so the session time zone never shifts it.  Lines
    from sites west or east of UTC can show -1 or +1 around midnight; a
    collector that holds lines back shows up as a tail of large delays.
    Unreadable lines have no event time and are left out.
    """
    parts = []
    for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log)):
        events = keep_rows(classify_lines(table, kind), is_readable(), ["ts", "landed_at"])
        landed_day = F.floor(F.unix_seconds("landed_at") / SECONDS_PER_DAY).cast("int")
        event_day = F.datediff(F.col("ts").cast("date"), F.lit("1970-01-01").cast("date"))
        parts.append(
            events.select(F.lit(kind).alias("log"), (landed_day - event_day).alias("delay_days"))
        )
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("log", "delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
