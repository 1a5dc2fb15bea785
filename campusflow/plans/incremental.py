"""Keep a stored yearly report current by merging in newly landed lines.

Instead of recomputing the report from every line ever landed, each new
slice of lines (a landed day, a micro-batch of a stream) adds one part to a
store, a folder that only ever grows:

``lines/part=<part>``
    the slice, read and validated once: each unreadable line with its reason,
    and the slice's distinct facts.
``facts/part=<part>``
    those of its facts that no earlier part holds.
``report/part=<part>``
    what they change in the report, one row per year and person they touch:
    how many publications and hours to add.
``commits``
    one row per finished part.  Parts without one are never read, so a
    failure halfway leaves the report as it was.

A report row is the sum of its changes, so a slice writes no row of anybody
it does not mention.  As facts count only where they are new, applying a
slice again, or slices in another order, gives the same report.  After
``MERGE_AFTER`` parts their content moves into a single new part, which keeps
the number of files to read small; the work for that is spread over as many
slices.  Earlier parts stay for whoever still reads them.

A store takes one writer at a time and any number of readers.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.parsing import ATTENDANCE, PUBLICATION
from campusflow.operators.yearly import combine_yearly
from campusflow.plans.report import QUARANTINE_COLUMNS, line_outcomes

MERGE_AFTER = 32

# Facts of both logs share a table; badge and direction are null for a
# publication, author_text and publication_id for an entry or exit.
FACTS = "badge int, signed_hour int, direction int, author_text string, publication_id string, year int"
FACT_COLUMNS = ["year", "badge", "signed_hour", "direction", "author_text", "publication_id"]
SCHEMAS = {
    "lines": f"log string, line_id long, line string, reason string, outcome string, {FACTS}",
    "facts": FACTS,
    "report": "badge int, author_text string, count_pub long, hours long, year int",
}
COMMITS = "version long, slice string, part string, merged boolean, committed_at timestamp"


class ReportStore:
    """A folder that holds a report, the facts behind it and the lines that could not be read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._parts: list[str] | None = None
        self._version = 0

    def create(self) -> ReportStore:
        """Create an empty store; an existing folder is an error."""
        self.spark.createDataFrame([], COMMITS).write.mode("errorifexists").parquet(f"{self.root}/commits")
        return self

    def parts(self) -> list[str]:
        """The parts that make up the present content: the last merged one and all after it."""
        if self._parts is None:
            commits = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")
            last_merged = commits.where("merged").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
            rows = commits.where(F.col("version") >= last_merged).select("version", "part").collect()
            self._parts = [row["part"] for row in sorted(rows)]
            self._version = max((row["version"] for row in rows), default=0)
        return list(self._parts)

    def current_version(self) -> int:
        """The number of parts committed so far."""
        self.parts()
        return self._version

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        """Rows of one table (``lines``, ``facts`` or ``report``) in ``parts``, or in all present ones."""
        wanted = self.parts() if parts is None else parts
        if not wanted:
            return self.spark.createDataFrame([], SCHEMAS[table])
        files = self.spark.read.schema(f"{SCHEMAS[table]}, part string").option("basePath", f"{self.root}/{table}")
        return files.parquet(*[self.path(part, table) for part in wanted]).drop("part")

    def path(self, part: str, table: str) -> str:
        return f"{self.root}/{table}/part={part}"

    def write(self, rows: DataFrame, part: str, table: str) -> None:
        folders = ["outcome", "year"] if table == "lines" else ["year"]
        rows.write.mode("errorifexists").partitionBy(*folders).parquet(self.path(part, table))

    def commit(self, part: str, slice_id: str | None) -> int:
        """Make a part visible to readers; without a slice it replaces all parts before."""
        parts, version = self.parts(), self.current_version() + 1
        self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            F.lit(slice_id).cast("string").alias("slice"),
            F.lit(part).alias("part"),
            F.lit(slice_id is None).alias("merged"),
            F.current_timestamp().alias("committed_at"),
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._parts = [part] if slice_id is None else [*parts, part]
        self._version = version
        return version

    def quarantine(self) -> DataFrame:
        """(log, line_id, line, reason) of every unreadable line applied so far, each once."""
        unreadable = self.read("lines").where("outcome = 'quarantine'")
        return unreadable.select(*QUARANTINE_COLUMNS).dropDuplicates(["log", "line_id"])

    def changes(self, years: list[int] | None = None) -> DataFrame:
        """(year, badge, author_text, count_pub, hours): the changes of every report key, added up."""
        rows = self.read("report")
        if years is not None:
            rows = rows.where(F.col("year").isin(years))
        return rows.groupBy("year", "badge", "author_text").agg(
            F.sum("count_pub").alias("count_pub"), F.sum("hours").alias("hours")
        )

    def report(self, years: list[int] | None = None) -> DataFrame:
        """(year, person_id, count_pub, hours): the current report, or only ``years``."""
        changes = self.changes(years)
        return combine_yearly(
            changes.where("author_text is null").select("year", F.col("badge").alias("person_id"), "hours"),
            changes.where("author_text is not null").select("year", F.col("author_text").alias("person_id"), "count_pub"),
        )


def outcomes_of_both(attendance_rows: DataFrame, publication_rows: DataFrame) -> DataFrame:
    """One row per line of both logs, which may be streams: an unreadable line or a fact."""
    attendance = line_outcomes(attendance_rows, ATTENDANCE).withColumnRenamed("person_id", "badge")
    publications = line_outcomes(publication_rows, PUBLICATION).withColumnRenamed("person_id", "author_text")
    return attendance.unionByName(publications, allowMissingColumns=True)


def _new_part() -> str:
    return f"p{uuid.uuid4().hex}"


_YEAR_FOLDER = re.compile(r"/outcome=fact/year=(-?[0-9]+)/")


def apply_slice(store: ReportStore, attendance_rows: DataFrame, publication_rows: DataFrame, slice_id: str) -> int:
    """Merge one slice of raw log rows (``line_id``, ``line``) into the store; return the new version."""
    return apply_outcomes(store, outcomes_of_both(attendance_rows, publication_rows), slice_id)


def apply_outcomes(store: ReportStore, outcomes: DataFrame, slice_id: str) -> int:
    """Merge a slice given as :func:`outcomes_of_both`, which is read once; return the new version."""
    part = _new_part()
    store.write(outcomes.distinct(), part, "lines")
    lines = store.read("lines", [part])

    # Only stored facts of the same calendar years can be equal; their folders tell which.
    years = sorted({int(m.group(1)) for file in lines.inputFiles() if (m := _YEAR_FOLDER.search(file))})
    known = store.read("facts").where(F.col("year").isin(years)).alias("known")
    found = lines.where("outcome = 'fact'").select(*FACT_COLUMNS).alias("found")
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"known.{c}")) for c in FACT_COLUMNS]
    store.write(found.join(known, same, "left_anti"), part, "facts")

    changed = store.read("facts", [part]).groupBy("year", "badge", "author_text")
    store.write(
        changed.agg(
            F.count("publication_id").alias("count_pub"),
            F.coalesce(F.sum("signed_hour"), F.lit(0)).cast("long").alias("hours"),
        ),
        part,
        "report",
    )
    version = store.commit(part, slice_id)
    return merge_parts(store) if len(store.parts()) > MERGE_AFTER else version


def merge_parts(store: ReportStore) -> int:
    """Move the content of all present parts into one; return the new version.  The report stays as it is."""
    part = _new_part()
    unreadable = store.quarantine().select("*", F.lit("quarantine").alias("outcome"), F.lit(None).cast("int").alias("year"))
    store.write(unreadable, part, "lines")
    store.write(store.read("facts").repartition("year", F.pmod(F.xxhash64("badge", "author_text"), F.lit(64))), part, "facts")
    store.write(store.changes(), part, "report")
    return store.commit(part, None)


def refresh_by_landing_period(
    attendance_log: DataFrame,
    publication_log: DataFrame,
    store_root: str,
    period: str = "month",
) -> DataFrame:
    """Apply both logs to a new store one landing period at a time; return the report.

    ``period`` is a ``date_trunc`` unit of ``landed_at`` (``day``, ``week``,
    ``month``, ``quarter``, ``year``).  Only the period starts, one value per
    period, reach the driver.  Each slice is read with a plain range
    predicate on ``landed_at``, which Parquet pushes down to row-group
    statistics, so a slice does not scan the whole log.
    """
    spark = attendance_log.sparkSession
    store = ReportStore(spark, store_root).create()
    # Period starts as epoch microseconds: no time-zone round trip through Python.
    start_of = F.unix_micros(F.date_trunc(period, "landed_at")).alias("start")
    starts = [
        row["start"]
        for row in attendance_log.select(start_of)
        .unionByName(publication_log.select(start_of))
        .distinct()
        .orderBy("start")
        .collect()
    ]
    for index, start in enumerate(starts):
        in_slice = F.col("landed_at") >= F.timestamp_micros(F.lit(start))
        if index + 1 < len(starts):
            in_slice = in_slice & (F.col("landed_at") < F.timestamp_micros(F.lit(starts[index + 1])))
        apply_slice(
            store,
            attendance_log.where(in_slice).select("line_id", "line"),
            publication_log.where(in_slice).select("line_id", "line"),
            slice_id=f"landed-{start}",
        )
    return store.report()
