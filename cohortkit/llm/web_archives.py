"""Web archives (WARC) packaged in ZIP files, and a reader that fetches records without unpacking.

Each package stores, uncompressed, one archive member and its index.  The reader parses the ZIP end records
(with their 64-bit forms) and the central directory, finds where the stored members begin, and reads each
record by its range.  Packages are written and read by tasks through pyarrow's file systems, so the shared
folder may be local, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import store
from cohortkit.session import read_table, workspace

ARCHIVE, INDEX = "archive/data.warc", "indexes/index.cdxj"
#: Payloads shorter than this are always stored, even if another page has the same.
MIN_SHARED = 100
#: A package is closed once it holds this many bytes, so its index stays small.
PACKAGE_BYTES = 64 << 20
#: Payload bytes gathered before the reader passes rows on.
READ_BYTES = 8 << 20
_SMALL, _LARGE = 0xFFFF, 0xFFFFFFFF


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head of the page but no payload."""
    payload = row["html"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload if row["record_type"] == "response" else b"")
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if row["record_type"] == "revisit":
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """Page columns of one record; size and digest of a stored payload are taken from its bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields[name].removeprefix("<urn:page:").rstrip(">")) != "None" else None
    if fields["WARC-Type"] == "response":
        size, digest, refers_to = len(payload), hashlib.sha256(payload).hexdigest(), None
    else:
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha256:"), number("WARC-Refers-To")
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": refers_to,
    }


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of the data of every uncompressed member of a ZIP file."""

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    size = file.size()
    tail = read(max(0, size - _SMALL - 22), min(size, _SMALL + 22))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[at + 10 : at + 20])
    if _SMALL == count or _LARGE in (length, start):
        locator = tail.rfind(b"PK\x06\x07", 0, at)
        end = read(struct.unpack("<Q", tail[locator + 8 : locator + 16])[0], 56)
        length, start = struct.unpack("<QQ", end[40:56])
    directory, members, at = read(start, length), {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, n_name, n_extra, n_comment = struct.unpack("<10xH8xIIHHH", directory[at : at + 34])
        (offset,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, present only for fields that are full
                large = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(large) if x == _LARGE else x for x in (full, packed, offset))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            n_local = sum(struct.unpack("<HH", read(offset + 26, 4)))
            members[name] = (offset + 30 + n_local, full)
        at += 46 + n_name + n_extra + n_comment
    return members


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to ZIP packages and return their ``(path, records)``.

    Of pages with equal payloads of at least MIN_SHARED bytes, the one with the smallest page_id is stored and
    the others refer to it.  A null page is an empty payload.  Every task writes new files, and only those of
    tasks that succeeded are returned, so a repeated task leaves no page twice.
    """
    spark = pages.sparkSession
    folder = f"{workspace(spark)}/cohortkit/llm/web-archives-{uuid.uuid4().hex}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", html.cast("binary").alias("html"), F.octet_length(html).cast("bigint").alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"),
    )
    shared = rows.where(F.col("payload_bytes") >= MIN_SHARED).groupBy("payload_digest")
    shared = shared.agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    rows = rows.join(store(shared, "shared-payloads"), "payload_digest", "left").withColumn("refers_to", refers_to)
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    rows = rows.withColumn("record_type", kind).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((row["page_id"], _record(row, date)) for batch in batches for row in _rows(batch))
        for first in records:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            system, local = _open(path)
            system.create_dir(local.rsplit("/", 1)[0], recursive=True)
            index, at = [], 0
            with system.open_output_stream(local) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as member:
                    while first:
                        member.write(first[1])
                        index.append(json.dumps({"page": first[0], "offset": at, "length": len(first[1])}))
                        at += len(first[1])
                        first = next(records, None) if at < PACKAGE_BYTES else None
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

    return store(rows.mapInArrow(write, "path string, records bigint"), "packages")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def read_archives(packages: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of all records of ``packages (path)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, local = _open(path)
            with system.open_input_file(local) as file:
                members = stored_members(file)
                file.seek(members[INDEX][0])
                entries = [json.loads(line) for line in file.read(members[INDEX][1]).splitlines()]
                rows, size = [], 0
                for entry in entries:
                    file.seek(members[ARCHIVE][0] + entry["offset"])
                    rows.append(_parse(file.read(entry["length"])))
                    size += entry["length"]
                    if size >= READ_BYTES or entry is entries[-1]:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    columns = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return packages.select("path").repartition(max(packages.count(), 1)).mapInArrow(read, columns)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``pages`` table to packaged web archives and read every record back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages")))
