"""Every version that a row of the yearly report ever had, by the days lines landed.

Facts only ever join the report, each on the day its first line lands.  The
figures of a key are therefore running sums over those days, and one pass over
the dated facts gives every version, however many days the logs span.

Scale.  Facts are de-duplicated map-side with the earliest day they landed.
Windows run per year and author text, or per year and badge, over one row a
day at most, so their size is bounded by the calendar and not by the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.operators.facts import attendance_fact_columns, publication_fact_columns
from campusflow.operators.parsing import ATTENDANCE, PUBLICATION, classify_lines, is_readable, keep_rows


def landed_day(landed_at: Column) -> Column:
    """The UTC day of a landing time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int"))


def _dated_facts(log: DataFrame, kind: str) -> DataFrame:
    """Distinct facts of one log with ``day``, the first on which a line of theirs landed."""
    last = "direction" if kind == ATTENDANCE else "publication_id"
    columns = attendance_fact_columns() if kind == ATTENDANCE else publication_fact_columns()
    events = keep_rows(classify_lines(log, kind), is_readable(), ["ts", "person_id", last, "landed_at"])
    rows = events.select(*[c.alias(name) for name, c in columns.items()], landed_day(F.col("landed_at")).alias("day"))
    return rows.groupBy(*columns).agg(F.min("day").alias("day"))


def report_history(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(year, person_id, author_text, count_pub, hours, valid_from, valid_to): every version of every report row.

    A version holds from ``valid_from`` up to, but not on, ``valid_to``, which
    is null for the rows of the present report.  ``author_text`` is null for a
    row from attendance alone.  Values that come back after a change are a new
    version; lines that landed before or cannot be read start none.
    """
    entered = (
        _dated_facts(attendance_log, ATTENDANCE)
        .groupBy("year", F.col("person_id").alias("badge"), "day")
        .agg(F.sum("signed_hour").cast("long").alias("hours"), F.count(F.lit(1)).alias("moves"))
    )
    published = (
        _dated_facts(publication_log, PUBLICATION)
        .groupBy("year", F.col("person_id").alias("author_text"), "day")
        .agg(F.count(F.lit(1)).alias("publications"))
        .withColumn("badge", strict_int(F.col("author_text")))
    )
    # A badge's hours show in the row of each text that reads as the badge, and
    # in a row without a text until the first such text appears.
    texts = published.groupBy("year", "badge", "author_text").agg(F.min("day").alias("day"))
    first_text = texts.where("badge is not null").groupBy("year", "badge").agg(F.min("day").alias("day"))
    key = ["year", "badge", "author_text"]
    nothing = F.lit(0).cast("long")
    no_text = F.lit(None).cast("string").alias("author_text")
    changes = (
        published.select(*key, "day", "publications", nothing.alias("hours"), nothing.alias("moves"))
        .unionByName(
            entered.join(texts.drop("day"), ["year", "badge"]).select(
                *key, "day", nothing.alias("publications"), "hours", "moves"
            )
        )
        .unionByName(entered.select("year", "badge", no_text, "day", nothing.alias("publications"), "hours", "moves"))
        .unionByName(
            first_text.select(
                "year", "badge", no_text, "day", F.lit(1).cast("long").alias("publications"), nothing.alias("hours"), nothing.alias("moves")
            )
        )
    )
    daily = changes.groupBy(*key, "day").agg(*[F.sum(c).alias(c) for c in ("publications", "hours", "moves")])
    by_day = Window.partitionBy(*key).orderBy("day")
    so_far = daily.select(*key, "day", *[F.sum(c).over(by_day).alias(c) for c in ("publications", "hours", "moves")])
    shown = F.when(F.col("author_text").isNull(), F.col("publications") == 0).otherwise(F.col("publications") > 0)
    row = F.struct(
        F.when(F.col("moves") > 0, F.col("badge").cast("string")).otherwise(F.col("author_text")).alias("person_id"),
        F.col("publications").alias("count_pub"),
        "hours",
    )
    rows = so_far.select(*key, "day", F.when(shown, row).alias("row"))
    changed = rows.withColumn("before", F.lag("row").over(by_day)).where(~F.col("row").eqNullSafe(F.col("before")))
    return (
        changed.withColumn("valid_to", F.lead("day").over(by_day))
        .where("row is not null")
        .select("year", "row.person_id", "author_text", "row.count_pub", "row.hours", F.col("day").alias("valid_from"), "valid_to")
    )
