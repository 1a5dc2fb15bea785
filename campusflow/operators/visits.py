"""True time on site: pair each entry with the exit that directly follows it.

Per badge, events are ordered by time, an entry before an exit at the same
second.  An entry whose next event is an exit forms a visit; every other
event is unpaired.  A visit belongs to the year of its entry.

Scale.  Each event is shuffled once, by badge and day; there repeated events
are dropped and the rest ordered.  A badge holding a large share of the log
thus spreads over the calendar, and without copies a day holds at most
2 x 86,400 events of it, whatever the size of the log.  The only cross-day step
works on the last event of each badge and day, a table bounded by the calendar
rather than by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY = -1
EXIT = 1


def paired_visit_hours(events: DataFrame) -> DataFrame:
    """(year, person_id, visits, hours, unpaired_events) from typed attendance events.

    ``hours`` is the total visit duration in seconds divided by 3600.
    Events with a direction other than -1 or 1, or without a badge or time, are ignored.  A year appears
    for a badge when it holds a visit entry or an unpaired event.
    """
    moves = (
        events.where(F.col("direction").isin(ENTRY, EXIT))
        .where(F.col("person_id").isNotNull() & F.col("ts").isNotNull())
        .select("person_id", "ts", "direction")
    )
    linked = _with_next_event(_dealt_by_day(moves, "person_id"))

    is_visit = _is_visit()
    seconds = F.when(is_visit, F.timestamp_diff("SECOND", F.col("ts"), F.col("next_ts")))
    # Each event counts in its own year; a visit also credits its exit's year
    # with one paired exit, so that exit is not counted as unpaired there.
    contributions = F.array_compact(
        F.array(
            F.struct(
                F.year("ts").alias("year"),
                F.lit(1).alias("events"),
                is_visit.cast("int").alias("visits"),
                F.coalesce(seconds, F.lit(0).cast("long")).alias("seconds"),
                F.lit(0).alias("paired_exits"),
            ),
            F.when(
                is_visit,
                F.struct(
                    F.year("next_ts").alias("year"),
                    F.lit(0).alias("events"),
                    F.lit(0).alias("visits"),
                    F.lit(0).cast("long").alias("seconds"),
                    F.lit(1).alias("paired_exits"),
                ),
            ),
        )
    )
    per_year = (
        linked.select("person_id", F.inline(contributions))
        .groupBy("year", "person_id")
        .agg(
            F.sum("events").alias("_events"),
            F.sum("visits").alias("visits"),
            F.sum("seconds").alias("_seconds"),
            F.sum("paired_exits").alias("_paired_exits"),
        )
    )
    unpaired = F.col("_events") - F.col("visits") - F.col("_paired_exits")
    return per_year.where((F.col("visits") > 0) | (unpaired > 0)).select(
        "year",
        "person_id",
        F.col("visits").cast("long").alias("visits"),
        (F.col("_seconds") / F.lit(3600.0)).alias("hours"),
        unpaired.cast("long").alias("unpaired_events"),
    )


def _with_next_event(moves: DataFrame, keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Each event once, with time and direction of the next one of the same ``keys``, ``next_ts`` and ``next_dir``.

    ``moves`` are entries and exits from :func:`_dealt_by_day`, alike in their
    other columns where key, time and direction are.
    """
    in_day = Window.partitionBy(*keys, "day").orderBy("ts", "direction")
    event = F.struct("ts", "direction")
    linked = moves.select("*", F.lead(event).over(in_day).alias("_next"), F.first(event).over(in_day).alias("_day_first"))
    # Copies of an event follow each other; only the last has another event next.
    linked = linked.where(~F.col("_next").eqNullSafe(event))

    # The last event of a day is followed by the first one of the next active day.
    across_days = Window.partitionBy(*keys).orderBy("day")
    day_ends = dealt(linked.where("_next is null"), *keys).withColumn("_next", F.lead("_day_first").over(across_days))
    return (
        linked.where("_next is not null")
        .unionByName(day_ends)
        .select(*moves.columns, F.col("_next.ts").alias("next_ts"), F.col("_next.direction").alias("next_dir"))
    )


def _dealt_by_day(events: DataFrame, *keys: str) -> DataFrame:
    """``events`` with their ``day``, those of the same ``keys`` and day together.

    Repeated events meet there too, so dropping them and ordering the day need
    no further shuffle.
    """
    return dealt(events.withColumn("day", F.to_date("ts")), *keys, "day")


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to all of the session's shuffle partitions.

    Left alone, Spark joins small partitions up to a size in compressed bytes;
    sorted in memory such a partition takes many times as much.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _is_visit() -> Column:
    """Whether an event is an entry directly followed by an exit; never null."""
    return F.coalesce((F.col("direction") == ENTRY) & (F.col("next_dir") == EXIT), F.lit(False))


def normalized_name(name: Column) -> Column:
    """``name`` in lower case without Unicode white space at its ends; null becomes empty."""
    return F.lower(F.regexp_replace(F.coalesce(name, F.lit("")), r"(?U)^\s+|\s+\z", ""))


def organization_visits(events: DataFrame, apart: bool = False) -> DataFrame:
    """(person_id, organization, entered, left): one row per visit, from typed attendance events.

    Names that differ in case or padding are one organisation.  Where copies
    of an entry name several, the first non-empty one in code point order
    counts; entries without a name have the empty text.  With ``apart``,
    entries and exits are paired within one badge and organisation, and events
    without a name are left out.
    """
    name = F.nullif(normalized_name(F.col("organization")), F.lit(""))
    named = (
        events.where(F.col("direction").isin(ENTRY, EXIT))
        .where(F.col("person_id").isNotNull() & F.col("ts").isNotNull())
        .select("person_id", "ts", "direction", name.alias("name"))
    )
    if apart:
        keys = ("person_id", "organization")
        moves = named.where("name is not null").withColumnRenamed("name", "organization")
        linked = _with_next_event(_dealt_by_day(moves, *keys), keys)
    else:
        copies = _dealt_by_day(named, "person_id").groupBy("person_id", "day", "ts", "direction")
        linked = _with_next_event(copies.agg(F.coalesce(F.min("name"), F.lit("")).alias("organization")))
    return linked.where(_is_visit()).select(
        "person_id", "organization", F.col("ts").alias("entered"), F.col("next_ts").alias("left")
    )


def visits_per_organization(events: DataFrame) -> DataFrame:
    """(year, organization, visits, hours): time on site by the year and organisation of the entry.

    Organisations as in :func:`organization_visits`; entries without a name
    form a group with the empty text.
    """
    return (
        organization_visits(events)
        .groupBy(F.year("entered").alias("year"), "organization")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            (F.sum(F.timestamp_diff("SECOND", F.col("entered"), F.col("left"))) / F.lit(3600.0)).alias("hours"),
        )
    )
