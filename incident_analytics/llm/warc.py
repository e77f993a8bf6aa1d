"""Web pages as WARC archives: writing, and reading record by record.

Every record is a gzip member of its own.  A page whose payload is equal to
another one's is kept as a revisit record that names it.  The reader inflates
an archive as a stream, frames records by their content length and verifies
their digests, so it holds one record at a time however large the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_path
from .batches import columns, record_batch, stored

# An archive is closed after the record that takes it over this size.
ARCHIVE_BYTES = 1_000_000_000
_READ_BYTES = 1 << 16
_PAGE_URI = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVES = columns("path string, records long")
_RECORDS = columns(
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
    "refers_to long, intact boolean, payload binary"
)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, compressed: the payload behind HTTP headers, or only those for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URI}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE_URI}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


class _Inflated:
    """The content of consecutive gzip members, read as it is needed."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.member, self.ready = stream, zlib.decompressobj(wbits=31), bytearray()

    def more(self) -> bool:
        """Inflate another piece; False at the end of the archive."""
        data = self.member.unused_data if self.member.eof else b""
        if self.member.eof:
            self.member = zlib.decompressobj(wbits=31)
        data = data or self.stream.read(_READ_BYTES)
        self.ready += self.member.decompress(data)
        return bool(data)

    def until(self, mark: bytes) -> bytes | None:
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self.more():
                if self.ready:
                    raise EOFError("archive ends inside a record's headers")
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record of an archive, in order."""
    inflated = _Inflated(stream)
    while (head := inflated.until(b"\r\n\r\n")) is not None:
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = _headers(head)
        block = inflated.take(int(headers["content-length"]))
        if inflated.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        yield headers, block


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    out, name, size, count = None, "", 0, 0
    for batch in batches:
        for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            if out is None:
                # A name of its own for each attempt: only finished archives are listed.
                name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = record(page_id, url, payload, refers_to, date)
            out.write(data)
            size, count = size + len(data), count + 1
            if size > ARCHIVE_BYTES:
                out.close()
                out = None
                yield record_batch(_ARCHIVES, [f"{folder}/{name}"], [count])
    if out is not None:
        out.close()
        yield record_batch(_ARCHIVES, [f"{folder}/{name}"], [count])


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a record for each page below the shared folder; ``(path, records)`` of the archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one of the largest id keeps the payload and the others refer to it.  A NULL
    payload is an empty one; rows without an id are left out.
    """
    spark = pages.sparkSession
    own = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).filter("page_id is not null")
    key = [F.sha2("payload", 256).alias("content"), "page_id"]
    shared = (
        own.filter(F.length("payload") >= min_revisit_bytes)
        .select(*key)
        .groupBy("content")
        .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least"))
        .filter("least < kept")
    )
    linked = own.withColumn("content", F.sha2("payload", 256)).join(shared, "content", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = linked.select("page_id", "url", "payload", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))
    folder = fresh_path(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return stored(rows.mapInArrow(partial(_write, folder=folder, date=date), _ARCHIVES), "warc-archives")


def _page_id(uri: str | None) -> int | None:
    return None if uri is None else int(uri.strip("<>").removeprefix(_PAGE_URI))


def _read(batches: Iterable[pa.RecordBatch], keep_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for headers, block in records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["warc-payload-digest"].removeprefix("sha1:")
                    revisit = headers["warc-type"] == "revisit"
                    intact = headers["warc-block-digest"] == f"sha1:{digest(block)}" and (revisit or digest(payload) == stated)
                    rows.append(
                        (
                            _page_id(headers["warc-record-id"]),
                            headers.get("warc-target-uri"),
                            int(_headers(http)["content-length"]),
                            stated,
                            headers["warc-type"],
                            _page_id(headers.get("warc-refers-to")),
                            intact,
                            payload if keep_payload and not revisit else None,
                        )
                    )
                    size += len(payload) if keep_payload else 100
                    if size > 4_000_000:
                        yield record_batch(_RECORDS, *zip(*rows))
                        rows, size = [], 0
            if rows:
                yield record_batch(_RECORDS, *zip(*rows))


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """One row per record of the archives listed in the column ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    a revisit, whose own ``payload`` is NULL; ``intact`` tells whether the
    digests match the content.  A truncated archive fails the job.
    """
    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(partial(_read, keep_payload=keep_payload), _RECORDS)
