"""Keep the yearly report current while both logs arrive as streams.

Both feeds are read as streams of raw rows (``line_id``, ``line``), parsed
and unioned into one streaming query.  Each micro-batch is read once and
merged into a :class:`~campusflow.plans.incremental.ReportStore` with
``foreachBatch``: unreadable lines go to the quarantine, readable ones
become facts, and new facts change the report rows of their people.

No watermark is used: a line that lands days late or twice still counts
exactly as in the batch report, because facts are de-duplicated against
the whole stored history of their key.  That history lives in the store's
Parquet tables rather than in the streaming state store: the live report,
the batch refresh and plain batch reads then share one format, and the
state stays compact (distinct facts per year) instead of growing with an
unbounded de-duplication state.  A micro-batch that runs again after a
restart finds its facts stored and changes nothing, so the end state does not
depend on where the query stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campusflow.plans.incremental import ReportStore, apply_outcomes, outcomes_of_both


def start_live_report(
    attendance_stream: DataFrame,
    publication_stream: DataFrame,
    store: ReportStore,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that merges every micro-batch of both feeds into ``store``.

    Slices are named after the checkpoint and the batch id, so the store's
    commits tell which batch of which query each part came from.
    """
    checkpoint_tag = hashlib.sha1(checkpoint_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_outcomes(store, batch, slice_id=f"stream-{checkpoint_tag}-{batch_id:012d}")

    outcomes = outcomes_of_both(attendance_stream.select("line_id", "line"), publication_stream.select("line_id", "line"))
    writer = outcomes.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def main(argv: list[str] | None = None) -> int:
    """``python -m campusflow.streaming.live_report ATT_DIR PUB_DIR STORE_DIR CHECKPOINT_DIR [--continuous]``.

    ``ATT_DIR`` and ``PUB_DIR`` receive Parquet files of landed rows (at
    least ``line_id`` and ``line``).  A new ``STORE_DIR`` is created on the
    first run and reused afterwards.  Without ``--continuous`` the query
    takes all input present now and stops.
    """
    import sys

    from pyspark.sql import SparkSession

    from campusflow.streaming.landing import stream_table

    args = list(sys.argv[1:] if argv is None else argv)
    continuous = "--continuous" in args
    paths = [a for a in args if a != "--continuous"]
    if len(paths) < 4:
        print(
            "usage: live_report ATT_DIR PUB_DIR STORE_DIR CHECKPOINT_DIR [--continuous]",
            file=sys.stderr,
        )
        return 2
    attendance_dir, publication_dir, store_dir, checkpoint_dir = paths[:4]
    spark = SparkSession.builder.appName("campusflow-live-report").getOrCreate()
    store = ReportStore(spark, store_dir)
    try:
        store.current_version()
    except Exception:  # no store there yet: this is the first run
        store = ReportStore(spark, store_dir).create()
    streams = [
        stream_table(spark, path, spark.read.parquet(path).schema, max_files_per_trigger=50)
        for path in (attendance_dir, publication_dir)
    ]
    query = start_live_report(
        streams[0], streams[1], store, checkpoint_dir, available_now=not continuous
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
