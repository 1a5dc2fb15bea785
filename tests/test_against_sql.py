"""Every table job equals its independent DuckDB statement, row for row.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from campusflow.operators import duckdb_sql as R
from campusflow.plans import table_jobs as J
from helpers import data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (J.normalize_lines, R.NORMALIZED_LINES_SQL),
    (J.line_fields, R.LINE_FIELDS_SQL),
    (J.local_time_parse, R.LOCAL_TIMES_SQL),
    (J.strict_int_parse, R.STRICT_INTS_SQL),
    (J.parse_attendance, R.ATTENDANCE_EVENTS_SQL),
    (J.parse_publications, R.PUBLICATION_EVENTS_SQL),
    (J.invalid_lines, R.INVALID_LINES_SQL),
    (J.line_quality_summary, R.LINE_OUTCOMES_SQL),
    (J.attendance_facts, R.ATTENDANCE_FACTS_SQL),
    (J.publication_facts, R.PUBLICATION_FACTS_SQL),
    (J.distinct_attendance, R.DISTINCT_ATTENDANCE_FACTS_SQL),
    (J.distinct_publications, R.DISTINCT_PUBLICATION_FACTS_SQL),
    (J.yearly_hours, R.HOURS_PER_YEAR_SQL),
    (J.yearly_publications, R.PUBLICATIONS_PER_YEAR_SQL),
    (J.combine_yearly, R.YEARLY_REPORT_SQL),
    (J.mixed_id_join, R.AUTHOR_BADGE_MATCH_SQL),
    (J.quarantined_report, R.YEARLY_REPORT_SQL),
    (J.report_text_sink, R.REPORT_TEXT_LINES_SQL),
    (J.report_read_back, R.YEARLY_REPORT_SQL),
    (J.report_order, R.ORDERED_REPORT_SQL),
    (J.report_preview, R.REPORT_HEAD_SQL),
    (J.unrostered_people, R.UNLISTED_BADGES_SQL),
    (J.roster_duplicates, R.REPEATED_ROSTER_LISTINGS_SQL),
    (J.landing_delays, R.LANDING_DELAY_HISTOGRAM_SQL),
    (J.paired_visit_hours, R.PAIRED_VISITS_SQL),
    (J.visits_per_organization, R.VISITS_BY_ORGANIZATION_SQL),
    (J.peak_occupancy, R.MOST_VISITS_AT_ONCE_SQL),
    (J.badge_conflicts, R.OVERLAPPING_VISITS_SQL),
    (J.publication_register, R.PUBLICATION_RECORDS_SQL),
    (J.quarantine_repair, R.REPAIRED_LINES_SQL),
    (J.report_history, R.REPORT_VERSIONS_SQL),
    (J.presence_and_publications, R.PRESENCE_OF_MEMBERS_SQL),
    (J.approx_active_people, R.PEOPLE_PER_YEAR_SQL),
    (J.approx_distinct_publications, R.PUBLICATION_IDS_PER_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    con = duck_for(scale)
    expected = rows_of_duck(con, sql)
    actual = rows_of_spark(job(spark, data_dir(scale)))
    assert len(actual) == len(expected)
    assert actual == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_lines_match_sql(spark, scale):
    con = duck_for(scale)
    expected = {(r[0], r[1]): (r[2], r[3], r[4]) for r in con.execute(R.REPEATED_LINES_SQL).fetchall()}
    actual = {
        (r["log"], r["line"]): (r["copies"], r["first_landed"], r["last_landed"])
        for r in J.duplicate_lines(spark, data_dir(scale)).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (copies, first, last) in expected.items():
        got = actual[key]
        assert got[0] == copies
        assert got[1].timestamp() == first.timestamp()
        assert got[2].timestamp() == last.timestamp()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_written_quarantine_matches_sql(spark, scale):
    import tempfile

    from campusflow.plans.report import write_quarantined_report

    folder = data_dir(scale)
    target = tempfile.mkdtemp(prefix="campusflow-quarantine-") + "/out"
    report = write_quarantined_report(
        spark.read.parquet(f"{folder}/attendance_log.parquet"),
        spark.read.parquet(f"{folder}/publication_log.parquet"),
        target,
    )
    con = duck_for(scale)
    assert rows_of_spark(report) == rows_of_duck(con, R.YEARLY_REPORT_SQL)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert rows_of_spark(quarantine) == rows_of_duck(con, R.INVALID_LINES_SQL)
