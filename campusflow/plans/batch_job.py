"""File-to-file batch job: two text log folders in, a text report folder out.

Usage (for example under ``spark-submit``)::

    python -m campusflow.plans.batch_job ATTENDANCE_PATH PUBLICATION_PATH OUTPUT_PATH

Fewer than three paths is a usage error and nothing is written; extra
arguments are ignored.  An existing output folder fails the job and is left
untouched.  Any unreadable line fails the job.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campusflow.plans.report import yearly_report
from campusflow.sources.report_files import read_report_lines, write_report
from campusflow.sources.tables import read_log

USAGE = "usage: batch_job ATTENDANCE_PATH PUBLICATION_PATH OUTPUT_PATH"


class UsageError(ValueError):
    """Raised when the job is given fewer than three paths."""


def run_report(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Read both logs as text, compute the report and save it as text lines.

    Returns the saved lines (``value``) read back from the output folder.
    """
    if len(args) < 3:
        raise UsageError(USAGE)
    attendance_path, publication_path, output_path = args[0], args[1], args[2]
    attendance = read_log(spark, attendance_path)
    publications = read_log(spark, publication_path)
    report = yearly_report(attendance, publications, line_col="value")
    write_report(report, output_path)
    return read_report_lines(spark, output_path)


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("campusflow-yearly-report").getOrCreate()
    run_report(spark, args)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
