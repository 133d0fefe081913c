"""WARC archives of web pages: a writer that stores repeated payloads once, and a reader.

Every record is a gzip member of its own. The reader takes an archive from front to back,
inflates it piece by piece and never holds more than one record, so archives can be of any
size. Both work on any file system that ``pyarrow.fs`` can open on the executors.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.session import fresh_dir
from tweetlens.sources.tables import load

#: Bytes read from an archive at once, and payload bytes handed to Spark at once.
CHUNK, BATCH = 1 << 16, 1 << 23
#: Shorter payloads are stored in full each time: a reference would save little.
LEAST_SHARED = 1000
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to string")


def _opened(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def record(record_id: str, target_uri: str | None, payload: bytes, n_bytes: int, sha1: str, date: str,
           refers_to: str | None = None) -> bytes:
    """One WARC record as a gzip member: a response with its payload or, if it refers to another
    record, a revisit that keeps only the HTTP header of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(target_uri or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + gzip.flush()


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    length = int(warc["content-length"])
    if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {warc.get('warc-record-id')} is not as long as it says")
    block, kind, digest = rest[:length], warc["warc-type"], warc.get("warc-payload-digest", "")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in warc.get("content-type", "") else (b"", b"", block)
    sha1 = base64.b32decode(digest[5:]).hex() if digest.lower().startswith("sha1:") else None
    size = len(payload)
    if kind == "revisit":
        payload, size = None, int(_headers(http).get("content-length", 0))
    elif sha1 and hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"the payload of record {warc.get('warc-record-id')} does not match its digest")
    plain = lambda name: warc[name].strip("<>") if name in warc else None
    return plain("warc-record-id"), kind, plain("warc-target-uri"), payload, size, sha1, plain("warc-refers-to")


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive in order, as :data:`RECORD_SCHEMA` has them.

    A record that is cut short, has another length than it states or fails its SHA-1 digest
    raises an error. A revisit has no payload but the size and digest of the one it stands for."""
    data = stream.read(CHUNK)
    while data:
        member, content = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            content.append(member.decompress(data))
            data = member.unused_data or stream.read(CHUNK)
        yield _parsed(b"".join(content))


def write_archives(records: DataFrame, folder: str, date: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``record_id, target_uri, payload, payload_bytes, payload_digest, refers_to`` rows as
    archives of about ``archive_bytes`` and return their ``path``, ``n_records`` and ``n_bytes``.

    Each task writes archives of its own. A task that runs again writes new ones, and only
    those of the attempt that succeeded are in the result, which is checkpointed."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        rows = (r for batch in batches for r in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, n, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and size < archive_bytes:
                    data = record(row.record_id, row.target_uri, row.payload or b"", row.payload_bytes,
                                  row.payload_digest, date, row.refers_to)
                    out.write(data)
                    n, size, row = n + 1, size + len(data), next(rows, None)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [n], "n_bytes": [size]})

    return records.mapInPandas(write, "path string, n_records long, n_bytes long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in the column ``path``, each archive in a task of its own.

    The number of tasks is given outright, or Spark would merge them: paths are few bytes, whatever they lead to."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            system, name = _opened(path)
            with system.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for found in read_records(stream):
                    rows.append(found)
                    size += len(found[3] or b"") + 500
                    if size > BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return archives.select("path").repartitionByRange(max(archives.count(), 1), "path").mapInPandas(read, RECORD_SCHEMA)


def page_records(pages: DataFrame) -> DataFrame:
    """Rows for :func:`write_archives` from ``page_id, url, html``; null pages are empty.

    Of pages with equal payloads of at least :data:`LEAST_SHARED` bytes, the one with the largest
    id keeps its payload and the others refer to it. The copies are found by digest alone, and the
    payloads are then shuffled by page, so a payload that many pages share gathers nowhere."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(
        F.col("size") >= LEAST_SHARED)
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (digests.join(stored, "digest").where(F.col("page_id") != F.col("stored"))
                .select("page_id", "stored").distinct())
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return (pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")
            .select(urn("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                    F.when(F.col("stored").isNull(), F.col("payload")).alias("payload"),
                    F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
                    urn("stored").alias("refers_to")))


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to new archives in the shared work folder and list what these hold."""
    archives = write_archives(page_records(load(spark, tables_dir, "pages", "page_id", "url", "html")),
                              fresh_dir(spark, "warc"), date)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return read_archives(archives).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", page("refers_to").alias("refers_to"))
