"""Web archives packed in ZIP files: writing pages, and reading records without extraction.

An archive is a ZIP file with a stored member of gzipped WARC records and a
stored index of where each record lies.  A reader needs only the end of the
file, where the ZIP directory is, and the index; then any range of records can
be read on its own, so one large archive is shared out among many tasks.

Pages whose payload another page has too are written as revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.session import scratch_path
from fixturelake.sources.tables import read_table

from llm.common import stage

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
LEAST_SHARED = 100


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """A path's file system; Hadoop writes local paths with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class Member(NamedTuple):
    """A file inside a ZIP archive: where its bytes start, how many there are, and how they are packed."""

    name: str
    start: int
    size: int
    method: int


def zip_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of a ZIP or ZIP64 archive, from its central directory."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        (zip64_end,) = struct.unpack_from("<Q", tail, end - 12)
        length, at = struct.unpack_from("<QQ", read(zip64_end, 56), 40)
    directory, found, here = read(at, length), {}, 0
    while here < length:
        _, _, flags, method, packed, full, n_name, n_extra, n_comment, header = struct.unpack_from("<4s4sHH8xIIHHH8xI", directory, here)
        name = directory[here + 46:here + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, wide = directory[here + 46 + n_name:here + 46 + n_name + n_extra], [full == 0xFFFFFFFF, packed == 0xFFFFFFFF, header == 0xFFFFFFFF]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values stand only for the fields that overflowed, in this order
                values = iter(struct.unpack_from(f"<{sum(wide)}Q", extra, 4))
                full, packed, header = (next(values) if w else v for w, v in zip(wide, (full, packed, header)))
            extra = extra[4 + n:]
        local = struct.unpack_from("<HH", read(header, 30), 26)
        found[name] = Member(name, header + 30 + sum(local), packed, method)
        here += 46 + n_name + n_extra + n_comment
    return found


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A gzipped WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    head["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}, rest


def parse(data: bytes) -> dict:
    """The page that one unpacked WARC record holds."""
    head, rest = _headers(data)
    http, payload = _headers(rest[:int(head["content-length"])])
    page, revisit = head["warc-record-id"][10:-1], head["warc-type"] == "revisit"
    return {"page_id": int(page) if page else None, "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
            "refers_to": int(head["warc-refers-to"][10:-1]) if revisit else None, "payload_bytes": int(http["content-length"]),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def _write(folder: str, date: str):
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def archives(batches) -> Iterator[tuple[str, int]]:
        rows = (dict(zip(b.schema.names, r)) for b in batches for part in range(0, len(b), 256) for r in zip(*(c.to_pylist() for c in b.slice(part, 256).columns)))
        row = next(rows, None)
        while row:
            # a new name for every attempt; only those of tasks that finish are ever read
            path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            system, name = _open(path)
            system.create_dir(name.rpartition("/")[0])
            with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
                with packed.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < ARCHIVE_BYTES:
                        data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"], date)
                        member.write(data)
                        index.append(f"{row['page_id']} {json.dumps({'offset': at, 'length': len(data)})}\n")
                        at += len(data)
                        row = next(rows, None)
                packed.writestr(INDEX, "".join(index))
            yield path, len(index)

    def run(batches):
        for path, n in archives(batches):
            yield pa.record_batch([[path], [n]], schema=schema)

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record for each row of ``pages`` (page_id, url, html) to archives under ``folder``.

    Returns the path and number of records of each archive.  A null html is an
    empty payload.  Of equal payloads of LEAST_SHARED bytes or more, the one with
    the smallest page_id is written, and the others revisit it.  Rows that share
    that page_id are all written.
    """
    digest = F.sha2(F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary"), 256)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), digest.alias("digest"))
    first = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.expr("if(page_id = first, null, first)")).drop("first")
    return stage(rows.mapInArrow(_write(folder, date), "path string, records long"), "archives")


def _locate(batches):
    """Runs of neighbouring records, from each archive's directory and index."""
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("sizes", pa.list_(pa.int64()))])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = _open(path)
            with system.open_input_file(name) as file:
                members = zip_members(file, file.size())
                records, index = members[RECORDS], members[INDEX]
                if records.method or index.method:
                    raise ValueError(f"{path} packs its members; only stored ones can be read in ranges")
                file.seek(index.start)
                runs = []
                for line in file.read(index.size).decode().splitlines():
                    at = json.loads(line.partition(" ")[2])
                    if not runs or at["offset"] + at["length"] > runs[-1][0] + RANGE_BYTES:
                        runs.append((at["offset"], []))
                    runs[-1][1].append(at["length"])
            yield pa.record_batch([[path] * len(runs), pa.array([records.start + r[0] for r in runs], pa.int64()), pa.array([r[1] for r in runs], pa.list_(pa.int64()))], schema=schema)


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _read(batches):
    for batch in batches:
        for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                data = memoryview(file.read_at(sum(sizes), start))
            ends = [0, *accumulate(sizes)]
            yield pa.RecordBatch.from_pylist([parse(zlib.decompress(data[a:b], 31)) for a, b in pairwise(ends)], schema=_PAGE)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives that ``archives`` names in its column path.

    Returns page_id, url, record_type (response or revisit), refers_to (for
    revisits), payload_bytes and payload_digest (SHA-256) of the full payload,
    and the payload, which revisits leave to the page they refer to.
    """
    runs = stage(archives.select("path").mapInArrow(_locate, "path string, start long, sizes array<long>"), "archive-ranges")
    return runs.repartition("path", "start").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    archives = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "wacz"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
