"""Ingest, then report: land both feeds by streaming, then run the batch job.

Each run is a full refresh into its own new work folder: the feeds land
under ``landing/``, their checkpoints under ``checkpoints/``, and the text
report under ``report/``.  Nothing earlier is deleted or reused.  Landing
ends when each feed has taken all of its current input; only then does the
batch report read the landed folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators.ordering import report_preview
from campusflow.plans.batch_job import run_report
from campusflow.sources.report_files import read_report
from campusflow.streaming.landing import land_feeds
from campusflow.workspace import path_exists

ATTENDANCE_FEED = "attendance"
PUBLICATION_FEED = "publication"


def run_pipeline(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    work_dir: str,
    preview_rows: int = 20,
) -> DataFrame:
    """Land the ``attendance`` and ``publication`` feeds, report, preview; return the report.

    Fails before landing anything if ``work_dir`` exists.
    """
    work_dir = work_dir.rstrip("/")
    if path_exists(spark, work_dir):
        raise FileExistsError(f"{work_dir} exists; every run needs a new work folder")
    landed = land_feeds(feeds, f"{work_dir}/landing", f"{work_dir}/checkpoints")
    output = f"{work_dir}/report"
    run_report(spark, [landed[ATTENDANCE_FEED], landed[PUBLICATION_FEED], output])
    report = read_report(spark, output)
    report_preview(report, preview_rows).show(preview_rows, truncate=False)
    return report


def main(argv: list[str] | None = None) -> int:
    """``python -m campusflow.plans.pipeline ATTENDANCE_DIR PUBLICATION_DIR WORK_DIR``.

    Both input folders receive raw text log files; ``WORK_DIR`` must not
    exist yet.  Lands everything currently in the folders, then reports.
    """
    import sys

    from campusflow.streaming.landing import stream_text

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 3:
        print("usage: pipeline ATTENDANCE_DIR PUBLICATION_DIR WORK_DIR", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("campusflow-ingest-report").getOrCreate()
    feeds = {
        ATTENDANCE_FEED: stream_text(spark, args[0], max_files_per_trigger=100),
        PUBLICATION_FEED: stream_text(spark, args[1], max_files_per_trigger=100),
    }
    run_pipeline(spark, feeds, args[2])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
