"""Shared working folders for jobs that write files.

Jobs that land streams, save reports or cut lineage write under the folder
the cluster names in ``spark.checkpoint.dir`` (or the session's checkpoint
directory), which every executor can reach.  When neither is set, they use
a sub-folder of the SQL warehouse (``spark.sql.warehouse.dir``), the place
the session already keeps its managed tables, and make it the session's
checkpoint directory too.  Each run takes a fresh, uniquely named
sub-folder, so no run reads or overwrites another's files, and nothing here
ever deletes a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder of this session.

    The checkpoint directory if the session has one, else the
    ``spark.checkpoint.dir`` setting, else a folder in the SQL warehouse.
    Never a machine-local temporary folder: that would break as soon as
    tasks run on more than one host.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext handle
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context is None:
            return configured.rstrip("/")
        context.setCheckpointDir(configured)
        return context.getCheckpointDir().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write files"
        )
    fallback = f"{warehouse.rstrip('/')}/campusflow-work"
    if context is None:
        return fallback
    on_one_host = context.master.startswith("local") and not context.master.startswith("local-cluster")
    if not on_one_host and _filesystem(spark, fallback)[1].getScheme() == "file":
        raise RuntimeError(
            f"executors on other hosts cannot reach {fallback}: set spark.checkpoint.dir to a shared folder"
        )
    context.setCheckpointDir(fallback)
    return context.getCheckpointDir().rstrip("/")


def _filesystem(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, files = _filesystem(spark, path)
    return files.exists(place)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under :func:`shared_root`."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` saved in a new shared folder and read back.

    Later steps start from the saved rows, so a lost executor costs a re-read
    and not the work before.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_match(spark: SparkSession, pattern: str) -> str | None:
    """The last path by name that matches a glob ``pattern``, None if there is none."""
    place, files = _filesystem(spark, pattern)
    found = files.globStatus(place)
    return max((str(status.getPath()) for status in found or []), default=None)
