"""A fixed, total order of the report for display and line-by-line comparison.

Rows are ordered by year, then by the author's integer value (texts that
are not integers first), then by the person text by code point, then by
count and hours.  Rows equal in every column are interchangeable.

``report_order`` numbers every row without moving the report through one
task: it range-partitions and sorts in parallel, saves the sorted result to
the shared checkpoint folder (so that every later read sees the same
partitions), counts rows per partition, turns the counts into starting
offsets (one row per partition) and adds each row's index inside its
partition.  ``report_preview`` needs only the first rows, which Spark finds
with a per-partition top-k and a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.workspace import shared_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_columns() -> list:
    return [
        F.col("year").asc(),
        F.col("_badge").asc_nulls_first(),
        F.col("person_id").asc(),
        F.col("count_pub").asc(),
        F.col("hours").asc(),
    ]


def _with_sort_key(report: DataFrame) -> DataFrame:
    return report.select(
        "year", "person_id", "count_pub", "hours", strict_int(F.col("person_id")).alias("_badge")
    )


def report_order(report: DataFrame) -> DataFrame:
    """(position, year, person_id, count_pub, hours): the report numbered 1..n in order."""
    shared_root(report.sparkSession)  # the sorted copy is checkpointed to the shared folder
    ordered = _with_sort_key(report).orderBy(*_sort_columns()).checkpoint(eager=True)
    indexed = ordered.withColumn("_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_id"), _INDEX_BITS).alias("_part"),
        (F.col("_id") - F.shiftleft(F.shiftright(F.col("_id"), _INDEX_BITS), _INDEX_BITS)).alias(
            "_index"
        ),
    )
    # One row per partition: a size bound that does not grow with the data.
    starts = (
        indexed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            (
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
            ).alias("_start"),
        )
    )
    return indexed.join(F.broadcast(starts), "_part").select(
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_index") + 1).alias("position"),
        "year",
        "person_id",
        "count_pub",
        "hours",
    )


def report_preview(report: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of :func:`report_order`, with their positions."""
    top = _with_sort_key(report).orderBy(*_sort_columns()).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*_sort_columns())).cast("long").alias("position"),
        "year",
        "person_id",
        "count_pub",
        "hours",
    )
