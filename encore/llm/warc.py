"""Write web pages to WARC archives and read selected records back by their byte ranges.

Each task writes archives of its own and returns an index row per record:
archive, offset, length, URL and payload digest.  A task that is run again
writes under a new name, and only the rows of the run that counts enter the
index, so leftovers of lost executors are never read.  Readers choose index
rows, sort them by place and fetch neighbouring records in one read.

Archives lie in the cluster's shared folder, which tasks reach through
pyarrow's file systems (local or mounted paths, S3, GCS, HDFS).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import settled, shared_dir

#: A shorter payload is always written out, as a reference would hardly save space.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are fetched in one read, of at most READ_BYTES.
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20

INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _record(page: dict, date: str) -> bytes:
    """One gzip member holding a ``response`` or ``revisit`` record."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (page["html"] or "").encode()
    name = f"urn:uuid:{uuid.uuid4()}" if page["page_id"] is None else f"urn:page:{page['page_id']}"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{page['payload_digest']}"}
    if page["url"]:
        fields["WARC-Target-URI"] = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the index.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the largest id holds the payload and the others refer to it.  A null
    payload counts as empty, and a page without id or URL is written without.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    originals = (pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    pages = pages.join(originals, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        out, offset, name = None, 0, ""
        try:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        system.create_dir(base, recursive=True)
                        out = system.open_output_stream(f"{base}/{name}", compression=None)
                    record = _record(page, date)
                    out.write(record)
                    index.append({"page_id": page["page_id"], "url": page["url"], "payload_digest": page["payload_digest"],
                                  "archive": f"{folder}/{name}", "offset": offset, "length": len(record)})
                    offset += len(record)
                if index:
                    yield pa.RecordBatch.from_pylist(index, schema=_INDEX_TYPES)
        finally:
            if out is not None:
                out.close()

    return settled(pages.mapInArrow(write, INDEX))


_INDEX_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                          ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORD_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parsed(row: dict, member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    record = _fields(head)
    http, _, payload = rest[: int(record["Content-Length"])].partition(b"\r\n\r\n")
    refers = record.get("WARC-Refers-To")
    return {"page_id": row["page_id"], "url": row["url"], "record_type": record["WARC-Type"],
            "refers_to": int(refers.strip("<>").rpartition(":")[2]) if refers else None,
            "payload_digest": record["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload": None if refers else payload}


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows point to; ``payload`` is null for revisits."""

    def fetch(run: list[dict]) -> pa.RecordBatch:
        system, path = _file_system(run[0]["archive"])
        start = run[0]["offset"]
        with system.open_input_file(path) as archive:
            data = archive.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
        found = [_parsed(r, data[r["offset"] - start : r["offset"] - start + r["length"]]) for r in run]
        return pa.RecordBatch.from_pylist(found, schema=_RECORD_TYPES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if run and (row["archive"] != run[0]["archive"]
                            or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES
                            or row["offset"] + row["length"] > run[0]["offset"] + READ_BYTES):
                    yield fetch(run)
                    run = []
                run.append(row)
        if run:
            yield fetch(run)

    return (index.select("page_id", "url", "archive", "offset", "length").repartitionByRange("archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder and describe each page as read back."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    records = read_records(write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder))
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select("page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                          digest.alias("payload_digest"), "record_type", "refers_to", "url")
