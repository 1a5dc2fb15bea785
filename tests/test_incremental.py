"""Merging slices into a stored report: equal to the batch report, idempotent."""

from __future__ import annotations

import os
import tempfile

from campusflow.plans.incremental import (
    ReportStore,
    apply_outcomes,
    apply_slice,
    merge_parts,
    outcomes_of_both,
    refresh_by_landing_period,
)
from campusflow.plans.report import quarantined_report
from helpers import data_dir, log_table, report_rows

# Made-up lines: badge 7 gains a matching author only in the second slice.
SLICE_1_A = ["2021-03-01 09:00:00|U|7|-1", "2021-03-01 17:00:00|U|7|1", "bad line"]
SLICE_1_P = ["2021-03-01 10:00:00|U|007|X", "2021-03-01 10:00:00|U|ext-1|Y"]
SLICE_2_A = ["2021-03-02 09:00:00|U|7|-1", "2021-03-01 17:00:00|U|7|1", "2022-01-01 08:00:00|U|8|-1"]
SLICE_2_P = ["2021-07-01 10:00:00|U|7|Z", "2021-08-01 10:00:00|U|ext-1|Y", "2022-01-02 10:00:00|U|8|W"]


def test_slices_merge_to_batch_result(spark):
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(), "store")).create()
    a1, p1 = log_table(spark, SLICE_1_A), log_table(spark, SLICE_1_P, 100)
    a2, p2 = log_table(spark, SLICE_2_A, 10), log_table(spark, SLICE_2_P, 110)
    assert apply_slice(store, a1, p1, "one") == 1
    apply_slice(store, a2, p2, "two")
    after_two = report_rows(store.report())
    batch = quarantined_report(a1.unionByName(a2), p1.unionByName(p2))
    assert after_two == report_rows(batch.report)
    apply_slice(store, a2, p2, "two")
    assert report_rows(store.report()) == after_two
    apply_slice(store, a1, p1, "one")
    assert report_rows(store.report()) == after_two
    reopened = ReportStore(spark, store.root)
    assert reopened.current_version() == 4
    assert report_rows(reopened.report()) == after_two
    assert [r["line"] for r in store.quarantine().collect()] == ["bad line"]


def test_landing_periods_on_odd_tables(spark):
    folder = data_dir("odd")
    attendance = spark.read.parquet(f"{folder}/attendance_log.parquet")
    publications = spark.read.parquet(f"{folder}/publication_log.parquet")
    stored = refresh_by_landing_period(
        attendance, publications, os.path.join(tempfile.mkdtemp(), "store"), period="year"
    )
    assert report_rows(stored) == report_rows(quarantined_report(attendance, publications).report)


def test_a_slice_writes_only_the_rows_it_changes(spark):
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(), "store")).create()
    first_a = log_table(spark, ["2021-03-01 09:00:00|U|7|-1", "2022-03-01 09:00:00|U|7|-1", "2022-03-01 09:00:00|U|8|-1"])
    later_a = log_table(spark, ["2022-04-01 17:00:00|U|7|1", "2022-04-01 09:30:00|U|8|-1"], 10)
    empty = log_table(spark, [], 100)
    apply_slice(store, first_a, empty, "first")
    apply_slice(store, later_a, empty, "later")
    written = store.read("report", store.parts()[1:]).collect()
    assert [(r["year"], r["badge"], r["hours"]) for r in written] == [(2022, 7, 17)]
    assert report_rows(store.report()) == [(2021, "7", 0, -9), (2022, "7", 0, 8), (2022, "8", 0, -9)]
    assert report_rows(store.report([2021])) == [(2021, "7", 0, -9)]


def test_merged_parts_hold_the_same(spark):
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(), "store")).create()
    a1, p1 = log_table(spark, SLICE_1_A), log_table(spark, SLICE_1_P, 100)
    a2, p2 = log_table(spark, SLICE_2_A, 10), log_table(spark, SLICE_2_P, 110)
    apply_slice(store, a1, p1, "one")
    apply_slice(store, a1, p1, "one")
    merge_parts(store)
    assert len(store.parts()) == 1
    apply_slice(store, a2, p2, "two")
    apply_slice(store, a1, p1, "one")
    for reader in (store, ReportStore(spark, store.root)):
        assert len(reader.parts()) == 3
        batch = quarantined_report(a1.unionByName(a2), p1.unionByName(p2))
        assert report_rows(reader.report()) == report_rows(batch.report)
        assert [r["line"] for r in reader.quarantine().collect()] == ["bad line"]


def test_unfinished_parts_are_not_read(spark):
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(), "store")).create()
    apply_slice(store, log_table(spark, SLICE_1_A), log_table(spark, SLICE_1_P, 100), "one")
    before = report_rows(store.report())
    # What a writer that stopped before its commit leaves behind.
    store.write(store.read("facts"), "stopped", "facts")
    store.write(store.read("report"), "stopped", "report")
    assert report_rows(ReportStore(spark, store.root).report()) == before


def test_a_slice_reads_every_line_once(spark):
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(), "store")).create()
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    outcomes = outcomes_of_both(log_table(spark, SLICE_1_A), log_table(spark, SLICE_1_P, 100))
    apply_outcomes(store, spark.createDataFrame(outcomes.rdd.map(counted), outcomes.schema), "one")
    assert reads.value == len(SLICE_1_A + SLICE_1_P)
    assert report_rows(store.report()) == report_rows(
        quarantined_report(log_table(spark, SLICE_1_A), log_table(spark, SLICE_1_P, 100)).report
    )
