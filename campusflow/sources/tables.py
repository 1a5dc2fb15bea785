"""Readers for the stored log tables and raw text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ATTENDANCE_TABLE = "attendance_log"
PUBLICATION_TABLE = "publication_log"
ROSTER_TABLE = "campus_roster"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored in ``folder`` (one file or a directory)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A raw text log: one row (``value``) per physical line of a file or folder.

    A line ends at a newline, a carriage return plus newline, or a lone
    carriage return.  Nothing is trimmed, parsed or dropped.  A folder
    written by a Spark sink is read through its commit log, so only
    committed files count.
    """
    return spark.read.text(path)
