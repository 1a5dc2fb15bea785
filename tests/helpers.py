from __future__ import annotations

import datetime as dt
import os

import duckdb

from pyspark.sql import DataFrame, SparkSession

LANDED = dt.datetime(2024, 1, 1, 0, 0, 0)


def log_table(spark: SparkSession, lines: list[str], start_id: int = 0) -> DataFrame:
    """A small log table with the stored columns; every landing is at one instant."""
    rows = [(start_id + i, "test/file.log", LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, landed_file string, landed_at timestamp, line string")


def report_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        (r["year"], r["person_id"], r["count_pub"], r["hours"]) for r in df.collect()
    )


TABLES = ("attendance_log", "publication_log", "campus_roster", "events")


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir(scale), f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(normalize_value(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted(
        (tuple(normalize_value(v) for v in row) for row in df.collect()), key=repr
    )


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(
        (tuple(normalize_value(v) for v in row) for row in con.execute(sql).fetchall()), key=repr
    )
