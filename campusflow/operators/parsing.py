"""Turn raw log rows into classified, typed rows.

Both logs arrive as tables of raw text lines (``line_id``, ``line`` and the
landing columns).  This module validates every line once and derives the
typed columns from it:

* :func:`classify_lines` adds ``fields``, ``ts``, the typed id columns and a
  ``reason`` that is null for a readable line and otherwise names the first
  check it fails (``field_count``, ``timestamp``, ``person_id``,
  ``direction``).
* The public operators (:func:`line_fields`, :func:`parse_attendance`,
  :func:`invalid_lines`, ...) are projections over that one classification
  that keep or drop rows with :func:`keep_rows`, so Catalyst plans each as a
  single narrow stage after the Parquet scan: no shuffle, no Python.

The parse is staged as separate projections on purpose.  Each stage names
its result (``normalized``, ``fields``, ...) and later stages refer to the
name, so Catalyst keeps one evaluation of the expensive string work per row
instead of inlining the whole parse into every expression that uses it.

Rows are kept or dropped with :func:`keep_rows`, a generator rather than a
``Filter``.  Catalyst pushes a ``Filter`` below the projections it refers to
and substitutes their expressions, which would evaluate the whole parse
again inside the predicate (tens of copies of the string work per row).  A
generator is a barrier for that rewrite, so the parse runs exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import (
    field,
    normalize_line,
    parse_local_time,
    split_fields,
    strict_int,
)

ATTENDANCE = "attendance"
PUBLICATION = "publication"
LOG_KINDS = (ATTENDANCE, PUBLICATION)

# Reasons a line cannot be read, in the order they are checked.
REASONS = ("field_count", "timestamp", "person_id", "direction")


def _check_kind(kind: str) -> None:
    if kind not in LOG_KINDS:
        raise ValueError(f"log kind must be one of {LOG_KINDS}, got {kind!r}")


def with_normalized(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``normalized``: the line as the report reads it."""
    return lines.withColumn("normalized", normalize_line(F.col(line_col)))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``: the normalised line split at pipes."""
    return with_normalized(lines, line_col).withColumn(
        "fields", split_fields(F.col("normalized"))
    )


def classify_lines(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Validate every line of one log and add its typed fields.

    Adds ``fields``, ``ts`` (TIMESTAMP_NTZ), ``organization``, ``person_id``
    and the last column (``direction`` INT for attendance,
    ``publication_id`` STRING for publications), plus ``reason``: null when
    the line is readable, else the first failing check.  Publication ids and
    author texts are never checked; attendance ids and directions must be
    strict 32-bit integers.
    """
    _check_kind(kind)
    staged = with_fields(lines, line_col).select(
        "*",
        F.coalesce(F.size("fields"), F.lit(0)).alias("_field_count"),
        field(F.col("fields"), 0).alias("_time_text"),
        field(F.col("fields"), 1).alias("organization"),
        field(F.col("fields"), 2).alias("_person_text"),
        field(F.col("fields"), 3).alias("_last_text"),
    )
    if kind == ATTENDANCE:
        typed = staged.select(
            "*",
            parse_local_time(F.col("_time_text")).alias("ts"),
            strict_int(F.col("_person_text")).alias("person_id"),
            strict_int(F.col("_last_text")).alias("direction"),
        )
        reason = (
            F.when(F.col("_field_count") < 4, F.lit("field_count"))
            .when(F.col("ts").isNull(), F.lit("timestamp"))
            .when(F.col("person_id").isNull(), F.lit("person_id"))
            .when(F.col("direction").isNull(), F.lit("direction"))
        )
    else:
        typed = staged.select(
            "*",
            parse_local_time(F.col("_time_text")).alias("ts"),
            F.col("_person_text").alias("person_id"),
            F.col("_last_text").alias("publication_id"),
        )
        reason = F.when(F.col("_field_count") < 4, F.lit("field_count")).when(
            F.col("ts").isNull(), F.lit("timestamp")
        )
    return typed.withColumn("reason", reason).drop(
        "_field_count", "_time_text", "_person_text", "_last_text"
    )


def is_readable() -> Column:
    """Predicate over :func:`classify_lines` output: the line can be read."""
    return F.col("reason").isNull()


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, projected to ``columns``.

    Equivalent to ``df.where(condition).select(columns)``, written as an
    ``inline`` of a one-element (or null, hence empty) array so that the
    predicate stays above the parse instead of being inlined into the scan.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))


def tag_log(df: DataFrame, kind: str) -> DataFrame:
    """Prefix a ``log`` column naming the feed."""
    _check_kind(kind)
    return df.select(F.lit(kind).alias("log"), "*")


def normalize_lines(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, line_id, value): every row of both logs with its line normalised."""
    parts = [
        tag_log(with_normalized(table), kind).select(
            "log", "line_id", F.col("normalized").alias("value")
        )
        for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log))
    ]
    return parts[0].unionByName(parts[1])


def line_fields(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, line_id, fields): every row of both logs split into its fields."""
    parts = [
        tag_log(with_fields(table), kind).select("log", "line_id", "fields")
        for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log))
    ]
    return parts[0].unionByName(parts[1])


def local_time_parse(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, line_id, ts): the event time of every row, or null when unreadable."""
    parts = [
        tag_log(with_fields(table), kind).select(
            "log", "line_id", parse_local_time(field(F.col("fields"), 0)).alias("ts")
        )
        for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log))
    ]
    return parts[0].unionByName(parts[1])


def strict_int_parse(attendance_log: DataFrame) -> DataFrame:
    """(line_id, person_id, direction) of every attendance row as strict 32-bit ints."""
    return with_fields(attendance_log).select(
        "line_id",
        strict_int(field(F.col("fields"), 2)).alias("person_id"),
        strict_int(field(F.col("fields"), 3)).alias("direction"),
    )


def parse_attendance(attendance_log: DataFrame) -> DataFrame:
    """Readable attendance lines as typed entry (-1) and exit (1) events.

    Columns: line_id, ts, organization, person_id, direction.  Any integer
    direction is kept; repeated lines stay as separate rows.
    """
    return keep_rows(
        classify_lines(attendance_log, ATTENDANCE),
        is_readable(),
        ["line_id", "ts", "organization", "person_id", "direction"],
    )


def parse_publications(publication_log: DataFrame) -> DataFrame:
    """Readable publication lines as typed authorship events.

    Columns: line_id, ts, organization, person_id, publication_id.  Author
    and publication texts are kept exactly as written.
    """
    return keep_rows(
        classify_lines(publication_log, PUBLICATION),
        is_readable(),
        ["line_id", "ts", "organization", "person_id", "publication_id"],
    )


def invalid_lines(attendance_log: DataFrame, publication_log: DataFrame) -> DataFrame:
    """(log, line_id, line, reason) for every line the report cannot read."""
    parts = [
        keep_rows(
            tag_log(classify_lines(table, kind), kind),
            ~is_readable(),
            ["log", "line_id", "line", "reason"],
        )
        for kind, table in ((ATTENDANCE, attendance_log), (PUBLICATION, publication_log))
    ]
    return parts[0].unionByName(parts[1])
