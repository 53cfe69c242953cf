"""Web archives: write pages as WARC records, and read archives back, damaged ones too.

Every record is a gzip member of its own.  A payload that was archived before is
written as a revisit, which keeps the HTTP headers and refers to the first record.
The reader checks each record's compression checksum, version line, lengths and
digest.  Where a check fails, it looks for the next member or version line that
starts a sound record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headway.session import fresh_folder

#: Bytes after which a writer starts a new archive.
ARCHIVE_BYTES = 32 << 20
#: Bytes read at a time.
READ_BYTES = 1 << 20

_START = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/1\.|\AWARC/1\.")
_ID = "urn:x-record:"
RECORD_FIELDS = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("n_bytes", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record: a response, or a revisit if it refers to an earlier one."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_ID}{quote(record_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if uri is None else quote(uri, safe="".join(map(chr, range(33, 127)))),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Refers-To": f"<{_ID}{quote(refers_to)}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, uri, payload, refers_to) as archives below ``folder``.

    Returns the archives that the job has finished (archive, records, n_bytes), from a
    table beside them.  A task that is repeated writes new archives and lists only
    those, so no record counts twice.  A null payload is an empty one.
    """
    files, place = fs.FileSystem.from_uri(folder)
    files.create_dir(place, recursive=True)

    listed = pa.schema([("archive", pa.string()), ("records", pa.int64()), ("n_bytes", pa.int64())])

    def write(batches):
        store, below = fs.FileSystem.from_uri(folder)
        out, name, n, size = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "refers_to")), strict=True):
                if out is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{below}/{name}", compression=None)
                record_id, uri, payload, refers_to = (value.as_py() for value in row)
                size += out.write(encode_record(record_id, uri, payload or b"", refers_to))
                n += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([[f"{folder}/{name}"], [n], [size]], schema=listed)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([[f"{folder}/{name}"], [n], [size]], schema=listed)

    listing = f"{folder}-finished"
    rows = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    rows.mapInArrow(write, "archive string, records long, n_bytes long").write.parquet(listing)
    return records.sparkSession.read.parquet(listing)


class _Bytes:
    """Part of a file around the place that is read."""

    def __init__(self, file):
        self.file, self.size = file, file.size()
        self.start, self.held = 0, b""

    def at(self, position: int, n: int) -> bytes:
        if not (self.start <= position and position + n <= self.start + len(self.held)):
            self.file.seek(position)
            self.start, self.held = position, self.file.read(max(n, READ_BYTES))
        return self.held[position - self.start:position - self.start + n]


class _Unsound(Exception):
    """A record that fails a check."""


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _plain_record(data: _Bytes, position: int) -> tuple[bytes, int]:
    head = b""
    while b"\r\n\r\n" not in head:
        more = data.at(position + len(head), 4096)
        if not more or len(head) > READ_BYTES:
            raise _Unsound("no end of headers")
        head += more
    head = head[:head.index(b"\r\n\r\n") + 4]
    length = _fields(head).get("content-length", "")
    if not length.isdigit():
        raise _Unsound("no length")
    if position + len(head) + int(length) + 4 > data.size:
        raise _Unsound("cut off")
    size = len(head) + int(length) + 4
    return data.at(position, size), size


def _member(data: _Bytes, position: int) -> tuple[bytes, int]:
    unpack, out, at = zlib.decompressobj(31), [], position
    try:
        while not unpack.eof:
            more = data.at(at, 1 << 16)
            if not more:
                raise _Unsound("cut off")
            out.append(unpack.decompress(more))
            at += len(more)
    except zlib.error as e:
        raise _Unsound("damaged compression") from e
    return b"".join(out), at - len(unpack.unused_data) - position


def _sound(record: bytes) -> dict[str, object]:
    """The columns of a record that passes all checks."""
    if not record.startswith(b"WARC/1."):
        raise _Unsound("no version line")
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not found or fields.get("content-length") != str(len(rest) - 4) or rest[-4:] != b"\r\n\r\n":
        raise _Unsound("wrong length")
    block = rest[:-4]
    told = fields.get("warc-block-digest", "")
    if told.startswith("sha1:") and told[5:] != digest(block):
        raise _Unsound("wrong digest")
    http = "application/http" in fields.get("content-type", "")
    top, _, body = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    told = fields.get("warc-payload-digest", "")
    if told.startswith("sha1:") and not revisit and told[5:] != digest(body):
        raise _Unsound("wrong payload digest")
    length = _fields(top).get("content-length", "") if revisit else str(len(body))
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
            "uri": fields.get("warc-target-uri"), "payload": None if revisit else body,
            "payload_bytes": int(length) if length.isdigit() else None,
            "payload_digest": told[5:] if told.startswith("sha1:") else digest(body),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None}


def salvage(file) -> Iterator[dict[str, object]]:
    """Every sound record of an open archive, and every gap between them, in order."""
    data, position, gap, problem = _Bytes(file), 0, None, None
    while position < data.size:
        try:
            start = data.at(position, 7)
            if start[:2] != b"\x1f\x8b" and start != b"WARC/1.":
                raise _Unsound("no record")
            record, size = (_member if start[:2] == b"\x1f\x8b" else _plain_record)(data, position)
            columns = _sound(record)
        except _Unsound as e:
            if gap is None:
                gap, problem = position, str(e)
            position = _next_start(data, position + 1)
            continue
        if gap is not None:
            yield {"position": gap, "n_bytes": position - gap, "problem": problem}
            gap = None
        yield {"position": position, "n_bytes": size, "problem": None} | columns
        position += size
    if gap is not None:
        yield {"position": gap, "n_bytes": data.size - gap, "problem": problem}


def _next_start(data: _Bytes, position: int) -> int:
    while position < data.size:
        before = position - 1
        part = data.at(before, READ_BYTES)
        found = _START.search(part, 1)
        if found:
            return before + found.start()
        position = before + max(len(part) - 8, 2) if before + len(part) < data.size else data.size
    return data.size


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read archives (archive: their addresses), one row per record or gap.

    A gap has a ``problem`` and no record columns; ``position`` and ``n_bytes`` say
    which bytes of the archive were set aside.  A revisit has no payload; its length
    and digest are those of the payload that it refers to.  An archive without bytes
    gives no rows.  Without ``payloads`` they are checked but not returned.
    """

    def read(batches):
        for archive in (value.as_py() for batch in batches for value in batch.column("archive")):
            store, place = fs.FileSystem.from_uri(archive)
            rows, size = [], 0
            with store.open_input_file(place) as file:
                for row in salvage(file):
                    size += 1000 + len(row.get("payload") or b"") * payloads
                    rows.append(row | {"archive": archive} | ({} if payloads else {"payload": None}))
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)

    listed = archives.select("archive").distinct()
    return listed.repartition(max(1, listed.count())).mapInArrow(read, from_arrow_schema(RECORD_FIELDS))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive pages (page_id, url, html) and return what the archives say of them.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is the response and the others revisit it.  A null html is an
    empty payload; a repeated row is archived each time.  Returns page_id, payload_bytes, payload_digest, record_type and
    refers_to; unreadable bytes are left out here and listed by ``read_archives``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = (digests.join(firsts, "digest").where(F.col("page_id") != F.col("refers_to"))
                .dropDuplicates(["page_id", "digest"]))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")).join(revisits, ["page_id", "digest"], "left").select(
        F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("uri"), "payload",
        F.col("refers_to").cast("string").alias("refers_to"))
    written = write_archives(records, fresh_folder(spark, "archives"))
    number = pages.schema["page_id"].dataType
    return (read_archives(written, payloads=False).where(F.col("problem").isNull())
            .select(F.url_decode(F.substring_index("record_id", ":", -1)).cast(number).alias("page_id"), "payload_bytes",
                    "payload_digest", "record_type",
                    F.url_decode(F.substring_index("refers_to", ":", -1)).cast(number).alias("refers_to")))
