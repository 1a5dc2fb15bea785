"""Land raw log feeds with Structured Streaming, unchanged and exactly once.

Each feed is one streaming query: a file source read in bounded batches
(``maxFilesPerTrigger``) and a text file sink with its own checkpoint.  The
sink commits each micro-batch's files through its metadata log, so a reader
of the landing folder sees committed batches only, and a query restarted
from its checkpoint neither loses nor repeats a batch.  Lines are written
as they arrive, duplicates included, each followed by a newline.

Files are taken whatever their modification time: collectors may hold files
back, and copies may keep old times.  Spark therefore remembers every file
name of a feed in its checkpoint.  For a feed that runs for years, start a new
input folder and checkpoint from time to time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campusflow.sources.tables import read_log


#: Spark's default skips files a week older than the newest one seen.
ANY_AGE = "36500d"


def stream_text(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of ``value`` lines from the text files arriving in ``directory``."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .text(directory)
    )


def stream_table(
    spark: SparkSession, directory: str, schema: StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of rows from the Parquet files arriving in ``directory``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(directory)
    )


def land_lines(
    lines: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    column: str = "value",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing ``column`` of a stream, unchanged, as text files into ``landing_dir``.

    With ``available_now`` the query takes all input present at start, in
    bounded batches, and then stops by itself.
    """
    writer = (
        lines.select(F.col(column).alias("value"))
        .writeStream.format("text")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def land_feeds(
    feeds: Mapping[str, DataFrame],
    landing_root: str,
    checkpoint_root: str,
    column: str = "value",
) -> dict[str, str]:
    """Land several feeds side by side, one folder and one checkpoint each.

    All queries start before any is awaited, so the feeds run concurrently
    and a failure of one does not touch another's folder or checkpoint.
    Returns the landing folder of each feed once all input has been taken.
    """
    paths = {name: f"{landing_root.rstrip('/')}/{name}" for name in feeds}
    queries = [
        land_lines(
            stream,
            paths[name],
            f"{checkpoint_root.rstrip('/')}/{name}",
            column=column,
        )
        for name, stream in feeds.items()
    ]
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as failure:  # a failed feed must not stop waiting for the others
            failures.append(failure)
    if failures:
        raise failures[0]
    return paths


def read_landed(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(feed, value): every committed physical line of each landing folder."""
    parts = [read_log(spark, path).select(F.lit(name).alias("feed"), "value") for name, path in paths.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
