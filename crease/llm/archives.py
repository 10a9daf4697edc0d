"""Web archives: WARC records in ZIP packages, written by many tasks and read in byte ranges.

Each task writes one package with two stored (uncompressed) members: ``archive/data.warc.gz``, a gzip
member for each record, and ``indexes/index.cdx``, a line for each record with its place. Readers parse
the central directory, ZIP64 fields included, to locate both members, and then fetch only the ranges
they need; nothing is unpacked or read whole. Packages can thus be far larger than a task's memory.

Every attempt of a task writes a file of its own, and the list of packages names those of the attempts
that counted. Files are reached through Arrow's file systems: local, HDFS, S3, GCS and others.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import reusable

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
SHARED_FROM = 100  # payloads of at least so many bytes are stored once
RANGE_RECORDS = 500
TASK_BYTES = 128 << 20  # compressed, read by one task
MOST_INDEX_TASKS = 10_000  # each reads the indexes of one or more packages
RECORD_ID = "urn:page:"
FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_first_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest and size of the payload, and ``first``: the smallest page_id with an equal large payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeated = (pages.where(F.col("size") >= SHARED_FROM).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return pages.join(repeated, "digest", "left")


def record(page_id: int | None, url: str | None, html: str | None, digest: str, size: int, first: int | None, date: str) -> bytes:
    """One WARC record. Revisits carry headers only and name the record that holds the equal payload."""
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (html or "").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (both lower-case) and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = lambda part: {k.lower(): v for k, v in (line.split(": ", 1) for line in part.decode().split("\r\n")[1:])}
    headers = fields(head)
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page (page_id, url, html) into packages under ``folder``; returns their paths.

    Null html is an empty payload and null url ``about:blank``. Of pages with equal payloads of at least 100
    bytes, those with the smallest page_id hold it and the others revisit it.
    """
    scheme, _, rest = folder.rstrip("/").rpartition("://")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, at = io.BytesIO(), 0
        with store.open_output_stream(f"{root.rstrip('/')}/{name}") as out, zipfile.ZipFile(Unseekable(out), "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                while batch is not None:
                    for row in batch.to_pylist():
                        data = gzip.compress(record(**row, date=date), compresslevel=3, mtime=0)
                        member.write(data)
                        index.write(b"%d %d\n" % (at, len(data)))
                        at += len(data)
                    batch = next(batches, None)
            package.writestr(zipfile.ZipInfo(INDEX), index.getvalue())
        yield pa.record_batch([pa.array([f"{scheme}://{rest}/{name}" if scheme else f"{rest}/{name}"])], ["path"])

    rows = with_first_pages(pages).select("page_id", "url", "html", "digest", "size", "first")
    return reusable(rows.mapInArrow(write, "path string"))


class Unseekable:
    """Only the writing side of a stream, for stores whose files cannot be rewritten."""

    def __init__(self, stream: pa.NativeFile):
        self.write, self.flush = stream.write, stream.flush


def located_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins and how long it is, from the central directory."""
    size = file.size()
    tail = min(size, 65_557 + 20)
    end = file.read_at(tail, size - tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP package")
    count, length, start = struct.unpack("<HII", end[at + 10:at + 20])
    if at >= 20 and end[at - 20:at - 16] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack("<Q", end[at - 12:at - 4])[0])
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, found, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_size, extra_size, note_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, part = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, present only for the fields that are full
                wide = iter(struct.unpack(f"<{part // 8}Q", extra[4:4 + part // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + part:]
        if method:
            raise ValueError(f"{name} is compressed: only stored members can be read in ranges")
        names = struct.unpack("<HH", file.read_at(4, offset + 26))
        found[name] = offset + 30 + sum(names), packed
        at += 46 + name_size + extra_size + note_size
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = located_members(file)
                start, _ = members[RECORDS]
                at, size = members[INDEX]
                places = [tuple(map(int, line.split())) for line in file.read_at(size, at).splitlines()]
            groups = [places[k:k + RANGE_RECORDS] for k in range(0, len(places), RANGE_RECORDS)]
            yield pa.record_batch([pa.array([path] * len(groups), pa.string()), pa.array([start + g[0][0] for g in groups], pa.int64()),
                                   pa.array([[n for _, n in g] for g in groups], pa.list_(pa.int64()))], ["path", "start", "sizes"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda uri: int(uri[len(RECORD_ID) + 1:-1]) if uri and len(uri) > len(RECORD_ID) + 2 else None
    for batch in batches:
        for part in batch.to_pylist():
            rows = []
            store, name = fs.FileSystem.from_uri(part["path"])
            with store.open_input_file(name) as file:
                file.seek(part["start"])
                for size in part["sizes"]:
                    warc, http, payload = parsed(gzip.decompress(file.read(size)))
                    rows.append((number(warc["warc-record-id"]), int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:"),
                                 warc["warc-type"], number(warc.get("warc-refers-to")), payload.decode()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()), strict=True)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archives(packages: DataFrame) -> DataFrame:
    """A row for every record of the packages at ``path``, with its payload (empty for revisits).

    Paths and ranges are small, what they name is not: so the number of tasks follows the packages, then the bytes to read.
    """
    paths = packages.select("path")
    ranges = reusable(paths.repartition(max(1, min(paths.count(), MOST_INDEX_TASKS)))
                      .mapInArrow(_ranges, "path string, start long, sizes array<long>"))
    count, size = ranges.agg(F.count("*"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism * 4, (size or 0) // TASK_BYTES)
    return ranges.repartition(max(1, min(count, tasks))).mapInArrow(_records, f"{FIELDS}, payload string")
