"""Web archives: write pages, normalise whole-file gzip streams, read records back.

Crawlers often compress a whole WARC file as one gzip stream, which can only
be read from its start.  The normaliser inflates such a file once, writes
every record as a gzip member of its own and puts an index of offsets beside
the archive, so that any record can be read alone.  While rewriting, it turns
records whose payload another record holds into short revisit records.

Archives lie in the shared folder of the session and are opened through
pyarrow's filesystems, so the folder may be local, HDFS or an object store.
Every write takes a new file name, and only the names that finished tasks
report are read, so repeated or lost tasks leave no trace in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize
from campusflow.workspace import fresh_dir

LEVEL = 4
SALTS = 16
CAPTURED = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "archive string, position long, page_id long, payload_digest string, payload_bytes long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _fields(lines: list[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def response_record(page_id: int | None, url: str | None, payload: bytes, captured: str = CAPTURED) -> bytes:
    """One WARC response record with ``payload`` as its HTTP body."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    )
    head = [("WARC-Type", "response"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", captured)]
    if url:
        head.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    head += [
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(http) + len(payload))),
    ]
    return b"WARC/1.1\r\n" + _fields(head) + http + payload + b"\r\n\r\n"


def _read_fields(stream) -> tuple[bytes, dict[str, str]]:
    first, fields = stream.readline(), {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return first, fields


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(WARC fields, block) of each record in an inflated stream."""
    while True:
        first, fields = _read_fields(stream)
        if not first:
            return
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)  # the two line ends after a record
        yield fields, block


def _as_revisit(fields: dict[str, str], block: bytes, refers_to: int | None) -> tuple[dict[str, str], bytes]:
    """The record without its payload, pointing to the page that holds it."""
    http = block[: block.index(b"\r\n\r\n") + 4]
    fields = fields | {
        "WARC-Type": "revisit",
        "WARC-Refers-To": _record_id(refers_to),
        "WARC-Profile": SAME_PAYLOAD,
        "Content-Length": str(len(http)),
    }
    return fields, http


def normalize_archive(source, target, index, revisits: dict[int, int | None]) -> int:
    """Rewrite one whole-file gzip archive record by record; returns the number of records.

    ``revisits`` maps positions in the archive to the page whose payload is
    the same.  ``index`` gets a JSON line (offset, length) for each record.
    """
    offset = count = 0
    with gzip.GzipFile(fileobj=source) as inflated:
        for count, (fields, block) in enumerate(read_records(io.BufferedReader(inflated, 1 << 20)), 1):
            if count - 1 in revisits:
                fields, block = _as_revisit(fields, block, revisits[count - 1])
            record = b"WARC/1.1\r\n" + _fields(list(fields.items())) + block + b"\r\n\r\n"
            member = gzip.compress(record, LEVEL, mtime=0)
            target.write(member)
            index.write(json.dumps([offset, len(member)]).encode() + b"\n")
            offset += len(member)
    return count


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and path; local folders may be written /x, file:/x or file:///x."""
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri.removeprefix('file:')}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as whole-file gzip archives, one per input partition.

    Returns one row per record: archive, position, page_id, payload_digest,
    payload_bytes.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        name, position = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as raw:
            with gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0) as out:
                for batch in batches:
                    rows = []
                    for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                        page_id = None if pd.isna(page_id) else int(page_id)
                        payload = (html or "").encode("utf-8", "replace")
                        out.write(response_record(page_id, url, payload))
                        rows.append((name, position, page_id, payload_digest(payload), len(payload)))
                        position += 1
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in WRITTEN.split(", ")]).astype(
                        {"page_id": "Int64"}
                    )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(write, WRITTEN)


def find_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``revisit`` and ``refers_to``.

    Of the records sharing a payload of at least ``least_bytes``, the one
    with the largest page_id keeps it and the others refer to it.  Rows of
    one payload are spread over salts, so a very common page is no hot key.
    """
    place = F.struct("page_id", "archive", "position")
    holders = (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max(place).alias("holder"), F.count(F.lit(1)).alias("records"))
        .where("records > 1")
        .select("payload_digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = records.withColumn("salt", F.pmod(F.xxhash64("archive", "position"), F.lit(SALTS)).cast("int"))
    return salted.join(holders, ["payload_digest", "salt"], "left").select(
        *records.columns,
        F.coalesce(~place.eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), F.lit(False)).alias("revisit"),
        F.col("holder.page_id").alias("refers_to"),
    )


def normalize_archives(records: DataFrame, source: str, target: str, tasks: int) -> DataFrame:
    """Rewrite each archive named in ``records``; returns (archive, records).

    Rows are few next to the archives behind them, so ``tasks`` states over
    how many tasks the archives are dealt.
    """

    def rewrite(group: pd.DataFrame) -> pd.DataFrame:
        files, old = _open(source)
        _, new = _open(target)
        files.create_dir(new, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        again = group[group["revisit"]]
        revisits = {int(p): None if pd.isna(r) else int(r) for p, r in zip(again["position"], again["refers_to"])}
        with (
            files.open_input_stream(f"{old}/{group['archive'].iloc[0]}", compression=None) as raw,
            files.open_output_stream(f"{new}/{name}", compression=None) as out,
            files.open_output_stream(f"{new}/{name}.index") as index,
        ):
            count = normalize_archive(raw, out, index, revisits)
        return pd.DataFrame({"archive": [name], "records": [count]})

    slim = records.select("archive", "position", "revisit", "refers_to")
    return slim.repartition(tasks, "archive").groupBy("archive").applyInPandas(rewrite, "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, found through their offset indexes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open(folder)
        for name in (name for batch in batches for name in batch["archive"]):
            rows = []
            with files.open_input_stream(f"{root}/{name}.index") as stream:
                places = [json.loads(line) for line in stream.read().splitlines()]
            with files.open_input_file(f"{root}/{name}") as archive:
                for offset, length in places:
                    archive.seek(offset)
                    record = io.BytesIO(gzip.decompress(archive.read(length)))
                    fields, block = next(read_records(record))
                    body = io.BytesIO(block)
                    _, http = _read_fields(body)
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and payload_digest(body.read()) != digest:
                        raise ValueError(f"{name}: payload at {offset} does not match its digest")
                    refers_to = _page_id(fields["WARC-Refers-To"]) if kind == "revisit" else None
                    rows.append(
                        (_page_id(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, refers_to)
                    )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in READ.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"}
            )

    return archives.select("archive").mapInPandas(read, READ)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` and return what the archives hold.

    Columns: page_id, payload_bytes, payload_digest (base32 SHA-1),
    record_type (response or revisit), refers_to.  Null html counts as an
    empty payload, null urls are left out of the record, repeated rows are
    records of their own, an empty table gives an empty result and other
    columns are ignored.
    """
    spark = pages.sparkSession
    raw, normal = fresh_dir(spark, "warc-streams"), fresh_dir(spark, "warc-records")
    written = materialize(write_archives(pages, raw), "warc-written")
    count = max(1, written.select("archive").distinct().count())
    # Twice as many tasks as archives, so few tasks get two.
    rewritten = normalize_archives(find_revisits(written, least_bytes), raw, normal, tasks=2 * count)
    return read_archives(materialize(rewritten, "warc-archives").repartition(count), normal)
