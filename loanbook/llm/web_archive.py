"""Web pages as WARC archives, written and read as a table of chunks.

A record is never held whole. Its payload is a run of rows, numbered within the
record, and each row carries the size and digest of the payload up to there; the
last has those of all of it. Writers and readers pass chunks on as they come.

Pages with equal payloads are stored once, as the response of the page with the
largest id; the others are short revisit records that refer to it.

Archives go to a folder that all executors share. A task writes a file of its own
name for each attempt and returns that name, so files of lost or repeated attempts
are never read.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import written
from loanbook.session import job_dir

CHUNK_BYTES = 1 << 18
MIN_REVISIT_BYTES = 0

CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk int, data binary, payload_bytes long, payload_digest string, last boolean"


def _header(row: dict, date: str) -> bytes:
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    page = "" if row["page_id"] is None else row["page_id"]
    fields = [
        ("WARC-Type", row["record_type"]),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + b32encode(bytes.fromhex(row["sha1"])).decode()),
        ("WARC-Payload-Length", str(row["payload_bytes"])),
        ("Content-Length", str(row["payload_bytes"] if row["record_type"] == "response" else 0)),
    ]
    if row["refers_to"] is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *[f"{name}: {value}\r\n" for name, value in fields], "\r\n"]).encode()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path = f"{base}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(base, recursive=True)
        records, member = 0, None
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:  # each record is a compressed member of its own
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(1, zlib.DEFLATED, 31)
                        out.write(member.compress(_header(row, date)))
                        records += 1
                    out.write(member.compress(row["data"] or b""))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        if records:
            yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "records": [records]})

    return run


class _Stream:
    """The unpacked bytes of an archive, a little at a time."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.held, self.member, self.packed = source, b"", None, b""

    def _more(self) -> bool:
        if not self.packed:
            self.packed = self.source.read(CHUNK_BYTES)
            if not self.packed:
                return False
        self.member = self.member or zlib.decompressobj(31)
        self.held += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unconsumed_tail
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, None
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to `mark`, without it; nothing at the end of the archive."""
        while mark not in self.held:
            if not self._more():
                return b""
        found, _, self.held = self.held.partition(mark)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes, in chunks."""
        while size:
            if not self.held and not self._more():
                raise EOFError("the archive ends inside a record")
            part, self.held = self.held[: min(size, CHUNK_BYTES)], self.held[min(size, CHUNK_BYTES) :]
            size -= len(part)
            if part:
                yield part


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _records(stream: _Stream) -> Iterator[dict]:
    while head := stream.until(b"\r\n\r\n"):
        field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        row = {"page_id": _page(field["WARC-Record-ID"]), "url": field["WARC-Target-URI"], "record_type": field["WARC-Type"], "refers_to": _page(field.get("WARC-Refers-To"))}
        size, done, digest = int(field["Content-Length"]), 0, hashlib.sha1()
        if not size:
            known = {"payload_bytes": int(field["WARC-Payload-Length"]), "payload_digest": field["WARC-Payload-Digest"].removeprefix("sha1:")}
            yield row | {"chunk": 0, "data": b""} | known | {"last": True}
        for chunk, data in enumerate(stream.take(size)):
            digest.update(data)
            done += len(data)
            yield row | {"chunk": chunk, "data": data, "payload_bytes": done, "payload_digest": b32encode(digest.digest()).decode(), "last": done == size}
        stream.until(b"\r\n\r\n")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        kinds = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
        )
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as source:
                    rows, size = [], 0
                    for row in _records(_Stream(source)):
                        rows.append(row)
                        size += len(row["data"])
                        if size > 8 * CHUNK_BYTES or len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, kinds)

    return run


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html) to WARC files in `folder`; path and number
    of records of each file.

    Among pages with equal payloads of at least `min_revisit_bytes`, all but the one
    with the largest page_id become revisits. Null html is an empty payload. Repeated
    rows are records of their own; pages without an id are always responses."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    sized = rows.withColumns({"sha1": F.sha1("html"), "payload_bytes": F.octet_length("html").cast("long")})
    shared = sized.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages")).where("pages > 1").select("sha1", "response")
    again = (F.col("response") != F.col("page_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    records = sized.join(shared, "sha1", "left").withColumn("refers_to", F.when(again, F.col("response"))).withColumn("record", F.monotonically_increasing_id())
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(stored / CHUNK_BYTES) - 1, F.lit(0)).cast("int"))
    chunks = records.withColumn("chunk", F.explode(starts)).select(
        "record",
        "page_id",
        "url",
        "sha1",
        "payload_bytes",
        "refers_to",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "chunk",
        F.when(F.col("refers_to").isNull(), F.substring("html", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).alias("data"),
    )
    return written(chunks.sortWithinPartitions("record", "chunk").mapInArrow(_write(folder), "path string, records long"), "archive-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of `files` (path) in `folder` as rows of one chunk each. The row
    marked `last` has the size and digest of the whole payload."""
    # An explicit number, as adaptive execution would merge a few short names into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks).mapInArrow(_read(folder), CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write `pages` to archives in the shared folder and list what they hold when read back."""
    folder = job_dir(pages.sparkSession, "web-archive")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    records = read_archives(write_archives(pages, folder), folder)
    return records.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
