"""Landing feeds by streaming and the live report: exactly once across restarts."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import pytest

from campusflow.plans.incremental import ReportStore
from campusflow.plans.pipeline import run_pipeline
from campusflow.plans.report import quarantined_report
from campusflow.streaming.landing import land_feeds, land_lines, read_landed, stream_table, stream_text
from campusflow.streaming.live_report import start_live_report
from helpers import log_table, report_rows

# Made-up log lines, including a repeated line, a bad line and one with an inner newline.
ATTENDANCE = [
    "2021-03-01 09:00:00|U|7|-1",
    "2021-03-01 17:00:00|U|7|1",
    "2021-03-01 17:00:00|U|7|1",
    "2021-03-02 09:00:00|U|8|-1\n",
    "never|U|8|1",
    "2021-03-02 10:00:00|U|9|-1\n2021-03-02 11:00:00|U|9|1",
]
PUBLICATIONS = ["2021-03-01 10:00:00|U|007|X", "2021-05-01 10:00:00|U|ext-1|Y", "2021-05-01|U|7|Z"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="campusflow-stream-")


def stage(spark, lines, folder, files):
    table = log_table(spark, lines).repartition(files)
    table.write.parquet(folder)
    return spark.read.parquet(folder).schema


def stop_after_first_batch(query, timeout_s: float = 60.0) -> None:
    """Stop a running query as soon as one micro-batch with input has completed."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.05)
    query.stop()


def physical_lines(values):
    out = []
    for value in values:
        out.extend((value + "\n").splitlines())
    return Counter(out)


def test_landing_resumes_without_loss_or_repeat(spark):
    root = scratch()
    source = os.path.join(root, "source")
    schema = stage(spark, ATTENDANCE, source, 3)
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")

    first = land_lines(
        stream_table(spark, source, schema, 1), landing, checkpoint, column="line", available_now=False
    )
    stop_after_first_batch(first)
    again = land_lines(stream_table(spark, source, schema, 1), landing, checkpoint, column="line")
    again.awaitTermination()
    landed = Counter(r["value"] for r in spark.read.text(landing).collect())
    assert landed == physical_lines(ATTENDANCE)

    idle = land_lines(stream_table(spark, source, schema, 1), landing, checkpoint, column="line")
    idle.awaitTermination()
    assert Counter(r["value"] for r in spark.read.text(landing).collect()) == landed


def test_two_feeds_land_side_by_side(spark):
    root = scratch()
    a_dir, p_dir = os.path.join(root, "a"), os.path.join(root, "p")
    log_table(spark, ATTENDANCE).select("line").write.text(a_dir)
    log_table(spark, PUBLICATIONS).select("line").write.text(p_dir)
    feeds = {"attendance": stream_text(spark, a_dir), "publication": stream_text(spark, p_dir)}
    paths = land_feeds(feeds, os.path.join(root, "landing"), os.path.join(root, "checkpoints"))
    rows = Counter((r["feed"], r["value"]) for r in read_landed(spark, paths).collect())
    expected = Counter({("attendance", v): n for v, n in physical_lines(ATTENDANCE).items()})
    expected.update({("publication", v): n for v, n in physical_lines(PUBLICATIONS).items()})
    assert rows == expected


def test_live_report_equals_batch_after_restart(spark):
    root = scratch()
    a_src, p_src = os.path.join(root, "a"), os.path.join(root, "p")
    a_schema = stage(spark, ATTENDANCE, a_src, 3)
    p_schema = stage(spark, PUBLICATIONS, p_src, 2)
    store = ReportStore(spark, os.path.join(root, "store")).create()
    checkpoint = os.path.join(root, "checkpoint")

    def start(available_now):
        return start_live_report(
            stream_table(spark, a_src, a_schema, 1),
            stream_table(spark, p_src, p_schema, 1),
            store,
            checkpoint,
            available_now=available_now,
        )

    stop_after_first_batch(start(False))
    start(True).awaitTermination()

    expected = quarantined_report(log_table(spark, ATTENDANCE), log_table(spark, PUBLICATIONS, 0))
    assert report_rows(store.report()) == report_rows(expected.report)
    quarantined = sorted(r["line"] for r in store.quarantine().collect())
    assert quarantined == sorted(r["line"] for r in expected.quarantine.collect())
    assert "never|U|8|1" in quarantined


def test_command_line_entry_points(spark):
    from campusflow.plans import pipeline
    from campusflow.sources.report_files import read_report
    from campusflow.streaming import live_report

    root = scratch()
    a_dir, p_dir = os.path.join(root, "a"), os.path.join(root, "p")
    clean_attendance = [line for line in ATTENDANCE if "\n" not in line and "never" not in line]
    log_table(spark, clean_attendance).select("line").write.text(a_dir)
    log_table(spark, PUBLICATIONS[:2]).select("line").write.text(p_dir)
    assert pipeline.main([a_dir, p_dir]) == 2
    work = os.path.join(root, "work")
    assert pipeline.main([a_dir, p_dir, work]) == 0
    expected = quarantined_report(log_table(spark, clean_attendance), log_table(spark, PUBLICATIONS[:2]))
    assert report_rows(read_report(spark, os.path.join(work, "report"))) == report_rows(expected.report)

    a_src, p_src = os.path.join(root, "as"), os.path.join(root, "ps")
    stage(spark, ATTENDANCE, a_src, 2)
    stage(spark, PUBLICATIONS, p_src, 1)
    store_dir, checkpoint = os.path.join(root, "store"), os.path.join(root, "ckpt")
    assert live_report.main([a_src, p_src, store_dir, checkpoint]) == 0
    assert live_report.main([a_src, p_src, store_dir, checkpoint]) == 0
    batch = quarantined_report(log_table(spark, ATTENDANCE), log_table(spark, PUBLICATIONS))
    assert report_rows(ReportStore(spark, store_dir).report()) == report_rows(batch.report)


def test_failed_feed_is_reported_after_the_other_finishes(spark):
    import pytest

    root = scratch()
    good = os.path.join(root, "good")
    log_table(spark, PUBLICATIONS).select("line").write.text(good)
    bad_source = os.path.join(root, "bad")
    log_table(spark, ["x"]).select("line").write.text(bad_source)
    # A feed whose rows all fail an assertion, so its query fails once it runs.
    broken = stream_text(spark, bad_source).selectExpr("assert_true(false) AS value")
    feeds = {"publication": stream_text(spark, good), "broken": broken}
    with pytest.raises(Exception):
        land_feeds(feeds, os.path.join(root, "landing"), os.path.join(root, "checkpoints"))
    landed = Counter(r["value"] for r in spark.read.text(os.path.join(root, "landing", "publication")).collect())
    assert landed == physical_lines(PUBLICATIONS)


def test_two_checkpoints_feeding_one_store_quarantine_each_line_once(spark):
    root = scratch()
    a_src, p_src = os.path.join(root, "a"), os.path.join(root, "p")
    a_schema = stage(spark, ATTENDANCE, a_src, 1)
    p_schema = stage(spark, PUBLICATIONS, p_src, 1)
    store = ReportStore(spark, os.path.join(root, "store")).create()
    for name in ("first", "second"):
        start_live_report(
            stream_table(spark, a_src, a_schema, 1),
            stream_table(spark, p_src, p_schema, 1),
            store,
            os.path.join(root, f"checkpoint-{name}"),
        ).awaitTermination()
    expected = quarantined_report(log_table(spark, ATTENDANCE), log_table(spark, PUBLICATIONS))
    assert report_rows(store.report()) == report_rows(expected.report)
    assert store.quarantine().count() == expected.quarantine.count()


def test_restarted_feed_takes_old_files_and_leaves_the_other_alone(spark):
    root = scratch()
    sources = {name: os.path.join(root, name) for name in ("doors", "papers")}
    for name, folder in sources.items():
        os.makedirs(folder)
        write_file(folder, "first.log", f"{name} one")

    def land(*names):
        feeds = {name: stream_text(spark, sources[name]) for name in names}
        return land_feeds(feeds, os.path.join(root, "landed"), os.path.join(root, "checkpoints"))

    paths = land("doors", "papers")
    write_file(sources["doors"], "held-back.log", "doors old", age_days=10)
    write_file(sources["doors"], "next.log", "doors new")
    land("doors")
    assert sorted((r["feed"], r["value"]) for r in read_landed(spark, paths).collect()) == [
        ("doors", "doors new"),
        ("doors", "doors old"),
        ("doors", "doors one"),
        ("papers", "papers one"),
    ]


def write_file(folder: str, name: str, line: str, age_days: int = 0) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(line + "\n")
    then = time.time() - age_days * 86400
    os.utime(path, (then, then))


def test_pipeline_refuses_an_existing_work_folder(spark):
    with pytest.raises(FileExistsError):
        run_pipeline(spark, {}, scratch())
