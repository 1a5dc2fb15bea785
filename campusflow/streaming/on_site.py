"""A live list of who is on site, kept while the entry and exit log streams in.

The state is one row per badge: its latest event.  "Latest" is a minimum over
an ordered struct, so events may arrive late, twice or in any order, and batch
sizes make no difference.  Spark keeps that state in the query's checkpoint,
combines a batch's events per task before it shuffles them, and never drops a
late one, as there is no watermark.

After every batch the whole list is saved as a new version: readers see
either the list before or the list after a batch.  A batch that is run again
after a stop saves an equal version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators.parsing import parse_attendance
from campusflow.operators.visits import ENTRY, EXIT, normalized_name
from campusflow.workspace import newest_match

COLUMNS = "person_id int, since timestamp_ntz, organization string"


def people_on_site(events: DataFrame) -> DataFrame:
    """(person_id, since, organization) for badges whose latest event is an entry.

    An exit at the same time counts as later.  Of several entries at that
    time, the first non-empty organisation in code point order counts, in
    lower case and without padding.  ``events`` may be a stream.
    """
    seconds_back = F.timestamp_diff("SECOND", F.col("ts"), F.lit("0001-01-01").cast("timestamp_ntz"))
    name = F.nullif(normalized_name(F.col("organization")), F.lit(""))
    # The smallest struct is the latest event, an exit before an entry, a named one before others.
    event = F.struct(
        seconds_back.alias("_back"),
        (-F.col("direction")).alias("_exit_first"),
        name.isNull().alias("_unnamed"),
        name.alias("organization"),
        F.col("ts").alias("since"),
        "direction",
    )
    return (
        events.where(F.col("direction").isin(ENTRY, EXIT))
        .where(F.col("person_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("person_id")
        .agg(F.min(event).alias("latest"))
        .where(F.col("latest.direction") == ENTRY)
        .select("person_id", "latest.since", F.coalesce("latest.organization", F.lit("")).alias("organization"))
    )


def start_on_site_list(
    attendance_stream: DataFrame, target: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that saves the list under ``target`` after every batch of landed rows.

    ``attendance_stream`` has ``line_id`` and ``line``; lines that cannot be
    read change nothing.  Started again with the same checkpoint, the query
    goes on where it stopped.
    """

    def save(people: DataFrame, batch_id: int) -> None:
        people.write.parquet(f"{target}/batch-{batch_id:012d}-{uuid.uuid4().hex}")

    people = people_on_site(parse_attendance(attendance_stream))
    writer = people.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_on_site_list(spark: SparkSession, target: str) -> DataFrame:
    """The newest completely saved list under ``target``; empty if there is none yet."""
    marker = newest_match(spark, f"{target}/batch-*/_SUCCESS")
    if marker is None:
        return spark.createDataFrame([], COLUMNS)
    return spark.read.schema(COLUMNS).parquet(marker.rsplit("/", 1)[0])


def main(argv: list[str] | None = None) -> int:
    """``python -m campusflow.streaming.on_site LANDED_DIR LIST_DIR CHECKPOINT_DIR [--continuous]``.

    ``LANDED_DIR`` receives Parquet files of landed rows.  Without
    ``--continuous`` the query takes all input present now and stops.
    """
    import sys

    from campusflow.streaming.landing import stream_table

    args = list(sys.argv[1:] if argv is None else argv)
    paths = [a for a in args if a != "--continuous"]
    if len(paths) < 3:
        print("usage: on_site LANDED_DIR LIST_DIR CHECKPOINT_DIR [--continuous]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("campusflow-on-site").getOrCreate()
    stream = stream_table(spark, paths[0], spark.read.parquet(paths[0]).schema, max_files_per_trigger=50)
    start_on_site_list(stream, paths[1], paths[2], "--continuous" not in args).awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
