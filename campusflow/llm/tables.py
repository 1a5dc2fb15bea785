"""Small shared steps: reading tables, writing intermediate tables, literal tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.workspace import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back.

    Later steps start from the written rows, so a lost executor costs a
    re-read and never a different result.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few rows known to the driver, built as one SQL literal."""
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_colons(schema)}>>")))


def _colons(schema: str) -> str:
    return ",".join(":".join(part.split()) for part in schema.split(","))


def salted_join(rows: DataFrame, groups: DataFrame, on: list[str], salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with the one row per key of ``groups``.

    Rows of one key are spread over ``salts`` tasks, so a key that holds a
    large part of all rows is no hot spot.  ``groups`` is repeated per salt
    and should hold only keys that need the join.
    """
    spread = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    return salted.join(spread, [*on, "_salt"], "left").drop("_salt")
