"""The yearly report: per year and person, publications and signed hours.

Two entry points share one plan:

* :func:`yearly_report` reads two tables of raw lines and fails the whole
  job on the first line it cannot read, as a strict batch job should when
  its input is supposed to be clean.
* :func:`quarantined_report` reads every line, sets unreadable lines aside
  with their reason, and reports on the rest.

Plan shape (per log): Parquet or text scan -> one narrow stage that
normalises, splits and types each line -> map-side de-duplication of facts
-> shuffle on the fact key -> per-(year, person) aggregate -> full outer
match of the two aggregates.  Only aggregated rows reach the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.facts import (
    attendance_fact_columns,
    attendance_facts,
    distinct_attendance,
    distinct_publications,
    publication_fact_columns,
    publication_facts,
)
from campusflow.operators.parsing import (
    ATTENDANCE,
    PUBLICATION,
    classify_lines,
    invalid_lines,
    is_readable,
    keep_rows,
)
from campusflow.operators.yearly import combine_yearly, yearly_hours, yearly_publications

ATTENDANCE_EVENT_COLUMNS = ["ts", "person_id", "direction"]
PUBLICATION_EVENT_COLUMNS = ["ts", "person_id", "publication_id"]


def _fail_on_unreadable(kind: str, line_col: str) -> Column:
    """True for a readable line; raises, naming the line and reason, otherwise."""
    message = F.concat(
        F.lit(f"malformed {kind} line ("),
        F.col("reason"),
        F.lit("): "),
        F.col(line_col),
    )
    return F.when(is_readable(), F.lit(True)).otherwise(F.raise_error(message))


def events_or_fail(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Typed events of one log; the job fails on the first unreadable line."""
    columns = ATTENDANCE_EVENT_COLUMNS if kind == ATTENDANCE else PUBLICATION_EVENT_COLUMNS
    classified = classify_lines(lines, kind, line_col)
    return keep_rows(classified, _fail_on_unreadable(kind, line_col), columns)


def readable_events(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Typed events of the readable lines of one log."""
    columns = ATTENDANCE_EVENT_COLUMNS if kind == ATTENDANCE else PUBLICATION_EVENT_COLUMNS
    return keep_rows(classify_lines(lines, kind, line_col), is_readable(), columns)


def report_from_distinct_facts(
    attendance_distinct: DataFrame, publication_distinct: DataFrame
) -> DataFrame:
    """The report from already de-duplicated facts: aggregate per year, match."""
    return combine_yearly(yearly_hours(attendance_distinct), yearly_publications(publication_distinct))


def report_from_facts(attendance_fact_rows: DataFrame, publication_fact_rows: DataFrame) -> DataFrame:
    """The report from fact rows: de-duplicate, aggregate per year, match."""
    return report_from_distinct_facts(
        distinct_attendance(attendance_fact_rows), distinct_publications(publication_fact_rows)
    )


def report_from_events(attendance_events: DataFrame, publication_events: DataFrame) -> DataFrame:
    """The report from typed events."""
    return report_from_facts(attendance_facts(attendance_events), publication_facts(publication_events))


def yearly_report(
    attendance_lines: DataFrame, publication_lines: DataFrame, line_col: str = "line"
) -> DataFrame:
    """(year, person_id, count_pub, hours) from two tables of raw lines.

    ``count_pub`` counts the distinct publication ids of an author text in a
    year.  ``hours`` is the sum of the year's distinct signed hours (hour of
    day times direction), not elapsed time, and may be negative.  Missing
    measures are 0.  Row order is not part of the result.  Any unreadable
    line fails the job when the result is computed.
    """
    return report_from_events(
        events_or_fail(attendance_lines, ATTENDANCE, line_col),
        events_or_fail(publication_lines, PUBLICATION, line_col),
    )


@dataclass(frozen=True)
class QuarantinedReport:
    """A report over the readable lines and the quarantine of the rest."""

    report: DataFrame
    quarantine: DataFrame


def quarantined_report(
    attendance_log: DataFrame, publication_log: DataFrame
) -> QuarantinedReport:
    """The report over every readable line, with unreadable lines set aside.

    The quarantine holds (log, line_id, line, reason) for each unreadable
    line; report plus quarantine account for every input line once.
    """
    report = report_from_events(
        readable_events(attendance_log, ATTENDANCE),
        readable_events(publication_log, PUBLICATION),
    )
    return QuarantinedReport(report, invalid_lines(attendance_log, publication_log))


QUARANTINE_COLUMNS = ["log", "line_id", "line", "reason"]


def _fact_columns(kind: str) -> dict[str, Column]:
    return attendance_fact_columns() if kind == ATTENDANCE else publication_fact_columns()


def line_outcomes(lines: DataFrame, kind: str) -> DataFrame:
    """One row per line of one log, which may be a stream: what the report makes of it.

    ``outcome`` is ``fact`` or ``quarantine``.  Quarantine rows carry
    (log, line_id, line, reason), fact rows only the fact columns of the log.
    """
    readable = is_readable()
    return classify_lines(lines, kind).select(
        F.when(readable, F.lit("fact")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.lit(kind).alias("log"),
        F.when(~readable, F.col("line_id")).alias("line_id"),
        F.when(~readable, F.col("line")).alias("line"),
        F.col("reason"),
        *[F.when(readable, column).alias(name) for name, column in _fact_columns(kind).items()],
    )


def classified_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Every unreadable line and every distinct fact of one log, in one table.

    These are the distinct rows of :func:`line_outcomes`: one per unreadable
    line (line ids are unique) and one per distinct fact.  The de-duplication
    is a single aggregation over both kinds of rows, combined map-side, so
    repeated facts (a busy badge, a re-sent publication) collapse before they
    are shuffled or written.
    """
    return line_outcomes(lines, kind).distinct()


def write_quarantined_report(
    attendance_log: DataFrame, publication_log: DataFrame, target: str
) -> DataFrame:
    """Validate every line once; write quarantine and report tables; return the stored report.

    Each log is scanned and parsed exactly once, into a staged table under
    ``target``/classified partitioned by outcome (see :func:`classified_rows`).
    The quarantine (``target``/quarantine) and the report
    (``target``/report) are then derived from the staged rows: the report
    reads only the distinct facts, and the staged table cuts the lineage
    back to the raw logs.
    """
    spark = attendance_log.sparkSession
    staged = {}
    for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log)):
        rows = classified_rows(table, kind)
        path = f"{target}/classified/{kind}"
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
        staged[kind] = spark.read.schema(rows.schema).parquet(path)

    quarantine = (
        staged[ATTENDANCE].where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    ).unionByName(
        staged[PUBLICATION].where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    )
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")

    facts = {
        kind: staged[kind].where(F.col("outcome") == "fact").select(*_fact_columns(kind).keys())
        for kind in staged
    }
    report = report_from_distinct_facts(facts[ATTENDANCE], facts[PUBLICATION])
    report.write.mode("errorifexists").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")
