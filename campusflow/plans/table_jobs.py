"""Jobs over the stored log tables, one per report, check or extract.

Each function takes a session and the folder holding the Parquet tables
``attendance_log``, ``publication_log`` and ``campus_roster`` and returns a
DataFrame.  Functions that write files (the text report, its read-back)
write under a fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import (
    authorship,
    facts,
    history,
    occupancy,
    ordering,
    parsing,
    presence,
    quality,
    sketches,
    visit_lengths,
    visits,
    yearly,
)
from campusflow.plans import repair
from campusflow.plans import report as report_plan
from campusflow.sources import report_files
from campusflow.sources.tables import (
    ATTENDANCE_TABLE,
    PUBLICATION_TABLE,
    ROSTER_TABLE,
    read_table,
)
from campusflow.workspace import fresh_dir, written


def _logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, ATTENDANCE_TABLE), read_table(spark, folder, PUBLICATION_TABLE)


def _attendance_events(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_attendance(read_table(spark, folder, ATTENDANCE_TABLE))


def _publication_events(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_publications(read_table(spark, folder, PUBLICATION_TABLE))


def _attendance_moves(spark: SparkSession, folder: str) -> DataFrame:
    """(ts, person_id, direction) of readable attendance lines, for jobs that drop line_id."""
    return report_plan.readable_events(
        read_table(spark, folder, ATTENDANCE_TABLE), parsing.ATTENDANCE
    )


def _authorships(spark: SparkSession, folder: str) -> DataFrame:
    """(ts, person_id, publication_id) of readable publication lines, without line_id."""
    return report_plan.readable_events(
        read_table(spark, folder, PUBLICATION_TABLE), parsing.PUBLICATION
    )


def _yearly_hours(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.yearly_hours(
        facts.distinct_attendance(facts.attendance_facts(_attendance_moves(spark, folder)))
    )


def _yearly_publications(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.yearly_publications(
        facts.distinct_publications(facts.publication_facts(_authorships(spark, folder)))
    )


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line_id, value): every line of both logs as the report reads it."""
    return parsing.normalize_lines(*_logs(spark, folder))


def line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line_id, fields): every line of both logs split into its fields."""
    return parsing.line_fields(*_logs(spark, folder))


def local_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line_id, ts): the zone-less event time of every line, or null."""
    return parsing.local_time_parse(*_logs(spark, folder))


def strict_int_parse(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, person_id, direction): attendance fields read as strict 32-bit ints."""
    return parsing.strict_int_parse(read_table(spark, folder, ATTENDANCE_TABLE))


def parse_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Readable attendance lines as typed entry and exit events."""
    return _attendance_events(spark, folder)


def parse_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Readable publication lines as typed authorship events."""
    return _publication_events(spark, folder)


def invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line_id, line, reason): every line the report cannot read."""
    return parsing.invalid_lines(*_logs(spark, folder))


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line_id, reason, repaired): malformed lines whose meaning is beyond doubt, put right."""
    return repair.repair_quarantine(*_logs(spark, folder), fresh_dir(spark, "quarantine-repair"))


def attendance_facts(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, year, person_id, signed_hour, direction) per readable attendance line."""
    return facts.attendance_facts(_attendance_events(spark, folder))


def publication_facts(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, year, person_id, publication_id) per readable publication line."""
    return facts.publication_facts(_publication_events(spark, folder))


def distinct_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct attendance facts, after the day has been dropped."""
    return facts.distinct_attendance(facts.attendance_facts(_attendance_moves(spark, folder)))


def distinct_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (year, author text, publication id) facts."""
    return facts.distinct_publications(facts.publication_facts(_authorships(spark, folder)))


def yearly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """(year, person_id, hours): the signed hours figure per badge and year."""
    return _yearly_hours(spark, folder)


def yearly_publications(spark: SparkSession, folder: str) -> DataFrame:
    """(year, person_id, count_pub): distinct publications per author text and year."""
    return _yearly_publications(spark, folder)


def combine_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """The report: yearly hours and publications matched on year and person."""
    return yearly.combine_yearly(_yearly_hours(spark, folder), _yearly_publications(spark, folder))


def mixed_id_join(spark: SparkSession, folder: str) -> DataFrame:
    """(year, author_text, matched_person_id): the badge each author text matches."""
    return yearly.mixed_id_join(_yearly_hours(spark, folder), _yearly_publications(spark, folder))


def quarantined_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all readable lines; the quarantine and report are written as tables."""
    target = fresh_dir(spark, "quarantined-report")
    return report_plan.write_quarantined_report(*_logs(spark, folder), target)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return report_plan.quarantined_report(*_logs(spark, folder)).report


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """The report numbered 1..n in its fixed display order."""
    return ordering.report_order(_report(spark, folder))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the ordered report."""
    return ordering.report_preview(_report(spark, folder))


def report_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Save the report as text lines in a new folder and return the saved lines."""
    target = fresh_dir(spark, "report-text")
    report_files.write_report(_report(spark, folder), target)
    return report_files.read_report_lines(spark, target)


def report_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Save the report as text, then parse the saved folder back into a table."""
    target = fresh_dir(spark, "report-text")
    report_files.write_report(_report(spark, folder), target)
    return report_files.read_report(spark, target)


def line_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(log, outcome, lines, distinct_lines): validation outcomes per log."""
    return quality.line_quality_summary(*_logs(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(log, line, copies, first_landed, last_landed) for re-delivered lines."""
    return quality.duplicate_lines(*_logs(spark, folder))


def unrostered_people(spark: SparkSession, folder: str) -> DataFrame:
    """(person_id, attendance_lines, publication_lines) for badges the roster lacks."""
    attendance, publications = _logs(spark, folder)
    return quality.unrostered_people(
        attendance, publications, read_table(spark, folder, ROSTER_TABLE)
    )


def paired_visit_hours(spark: SparkSession, folder: str) -> DataFrame:
    """(year, person_id, visits, hours, unpaired_events): real time on site."""
    return visits.paired_visit_hours(_attendance_moves(spark, folder))


def visits_per_organization(spark: SparkSession, folder: str) -> DataFrame:
    """(year, organization, visits, hours): real time on site per organisation."""
    return visits.visits_per_organization(_attendance_events(spark, folder))


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """(organization, day, peak, peak_at): most visits on site at one moment of each day."""
    return occupancy.peak_occupancy(_attendance_events(spark, folder))


def badge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping visits of one badge at two organisations, a sign of a copied or shared badge."""
    return occupancy.badge_conflicts(_attendance_events(spark, folder))


def publication_register(spark: SparkSession, folder: str) -> DataFrame:
    """(publication_id, published, authors, organizations): one record per publication."""
    return authorship.publication_register(_publication_events(spark, folder))


def collaboration_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """(author, cluster, cluster_size): authors connected through joint publications."""
    return authorship.collaboration_clusters(publication_register(spark, folder))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every report row, with the days on which it was valid."""
    return history.report_history(*_logs(spark, folder))


def presence_and_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Hours on site and publications of staff and students per organisation and year."""
    return presence.presence_and_publications(
        read_table(spark, folder, ROSTER_TABLE),
        paired_visit_hours(spark, folder),
        facts.publication_facts(_authorships(spark, folder)),
    )


def visit_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Usual and long visit lengths per organisation, month and year, from stored monthly summaries."""
    monthly = written(visit_lengths.monthly_visit_lengths(_attendance_events(spark, folder)), "monthly-visit-lengths")
    return visit_lengths.visit_length_percentiles(monthly)


def approx_active_people(spark: SparkSession, folder: str) -> DataFrame:
    """(year, people): estimated distinct badges on site per year."""
    return sketches.approx_active_people(facts.attendance_facts(_attendance_moves(spark, folder)))


def approx_distinct_publications(spark: SparkSession, folder: str) -> DataFrame:
    """(year, publications): estimated distinct publication ids per year."""
    return sketches.approx_distinct_publications(
        facts.publication_facts(_authorships(spark, folder))
    )


def incremental_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored report by merging both logs in quarterly landing slices."""
    from campusflow.plans.incremental import refresh_by_landing_period

    attendance, publications = _logs(spark, folder)
    return refresh_by_landing_period(
        attendance, publications, fresh_dir(spark, "report-store"), period="quarter"
    )


def roster_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(person_id, listings, organizations, kinds) for badges listed more than once."""
    return quality.roster_duplicates(read_table(spark, folder, ROSTER_TABLE))


def landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """(log, delay_days, lines): how many days readable lines land after their event."""
    return quality.landing_delays(*_logs(spark, folder))


def job_names() -> list[str]:
    """Names of the jobs in this module that take (spark, folder)."""
    import inspect

    return sorted(
        name
        for name, value in globals().items()
        if inspect.isfunction(value)
        and not name.startswith("_")
        and value.__module__ == __name__
        and list(inspect.signature(value).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    """``python -m campusflow.plans.table_jobs JOB TABLES_FOLDER OUTPUT_FOLDER``.

    Runs one job over the stored tables and writes its result as Parquet to
    a new folder (an existing folder is an error).
    """
    import sys

    args = list(sys.argv[1:] if argv is None else argv)
    names = job_names()
    if len(args) < 3 or args[0] not in names:
        print("usage: table_jobs JOB TABLES_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        print("jobs: " + ", ".join(names), file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"campusflow-{args[0]}").getOrCreate()
    globals()[args[0]](spark, args[1]).write.mode("errorifexists").parquet(args[2])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
