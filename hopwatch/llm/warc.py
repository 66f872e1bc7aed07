"""Write pages to WARC archives and read archives record by record.

Every record is a gzip member of its own, so an archive can be read from any
member on and damage stays within one record.  Archives are written through
Spark's text writer, which reaches every store that Spark reaches.  That writer
ends each row with a separator.  A gzip member ends with the high byte of its
length, which is zero for records under 16 MiB: the row leaves that byte out
and the separator, one zero byte, puts it back.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopwatch.config import staged

VERSION = "WARC/1.1"
ID_SCHEME = "urn:page:"
#: Profile of a revisit record whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, intact boolean, payload binary")


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def gzip_member(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(data) + packer.flush()


def build_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode("ascii")
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri or ID_SCHEME + record_id)
    head = [VERSION, f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID_SCHEME}{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{base32_digest(hashlib.sha1(block).digest())}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_SCHEME}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8") + block + b"\r\n\r\n"


class _Record:
    """Takes a record's bytes piece by piece; keeps the payload only if asked to."""

    def __init__(self, keep: bool):
        self.head, self.http = bytearray(), bytearray()
        self.fields: dict[str, str] | None = None
        self.left = 0
        self.tail = bytearray()
        self.block, self.payload, self.payload_bytes = hashlib.sha1(), hashlib.sha1(), 0
        self.in_payload = False
        self.kept = [] if keep else None

    def feed(self, data: bytes) -> None:
        if self.fields is None:
            self.head += data
            end = self.head.find(b"\r\n\r\n")
            if end < 0:
                return
            data = bytes(self.head[end + 4:])
            self.fields = _fields(self.head[:end])
            self.left = int(self.fields["content-length"])
        block, rest = data[:self.left], data[self.left:]
        self.left -= len(block)
        self.tail += rest
        self.block.update(block)
        if not self.in_payload:
            self.http += block
            end = self.http.find(b"\r\n\r\n")
            if end < 0:
                return
            block = bytes(self.http[end + 4:])
            del self.http[end:]
            self.in_payload = True
        self.payload.update(block)
        self.payload_bytes += len(block)
        if self.kept is not None:
            self.kept.append(block)

    def row(self) -> dict:
        if self.fields is None or self.left or self.tail != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        fields, revisit = self.fields, self.fields["warc-type"] == "revisit"
        named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        intact = fields.get("warc-block-digest") == f"sha1:{base32_digest(self.block.digest())}"
        if not revisit:
            intact = intact and named == base32_digest(self.payload.digest())
        size = int(_fields(self.http).get("content-length", 0)) if revisit else self.payload_bytes
        return {"record_id": _bare_id(fields.get("warc-record-id")), "record_type": fields["warc-type"],
                "target_uri": fields.get("warc-target-uri"), "refers_to": _bare_id(fields.get("warc-refers-to")),
                "payload_bytes": size, "payload_digest": named, "intact": intact,
                "payload": b"".join(self.kept) if self.kept is not None and not revisit else None}


def _fields(head: bytes | bytearray) -> dict[str, str]:
    lines = bytes(head).decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _bare_id(uri: str | None) -> str | None:
    return None if uri is None else uri.strip("<>").removeprefix(ID_SCHEME)


def read_records(archive: bytes | memoryview, keep_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order, inflated a piece at a time."""
    archive, at = memoryview(archive), 0
    while at < len(archive):
        inflate, record, empty = zlib.decompressobj(wbits=31), _Record(keep_payload), True
        while not inflate.eof:
            piece = archive[at:at + CHUNK]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            data = inflate.decompress(piece)
            at += len(piece) - len(inflate.unused_data)
            if data:
                empty = False
                record.feed(data)
        if not empty:
            yield record.row()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to a new folder of archives at ``path``.

    The payload is the text in UTF-8; null counts as empty.  Of rows with equal
    payloads of at least ``revisit_bytes`` bytes, the one with the smallest id
    is a response and the others revisit it; rows that also repeat that id are
    responses too.  A null id is written as an empty one, and is a revisit if
    any row with its payload has an id.  Each partition becomes one archive.
    """
    pages = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order_id"),
                         F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Written first, so that the join knows its size and moves no page for a short list.
    firsts = staged(pages.filter(F.octet_length("payload") >= revisit_bytes)
                    .groupBy("digest").agg(F.min("order_id").alias("first_id"), F.count("*").alias("copies"))
                    .filter("copies > 1").select("digest", "first_id"), "first-payloads")
    refers = F.when(~F.col("order_id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string"))

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = build_record(page_id or "", url, payload, base32_digest(bytes.fromhex(digest)), refers_to, date)
                member = gzip_member(record)
                if member[-1]:  # 16 MiB or more: an empty member supplies the final zero
                    member += gzip_member(b"")
                out.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    (pages.join(firsts, "digest", "left")
     .select("id", "url", "payload", "digest", refers.alias("refers_to"))
     .mapInArrow(members, "member binary")
     .select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").text(path))


def read_archives(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """One row per record of all archives in the folder ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, which do not repeat it.  ``intact`` tells whether the digests
    match the bytes.  A record whose length is wrong is an error.  A task holds
    one archive in memory, still compressed; Spark reads files of up to 2 GB so.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("intact", pa.bool_()), ("payload", pa.binary())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held, size = [], 0
                for row in read_records(archive.as_buffer(), keep_payload):
                    held.append(row)
                    size += 200 + len(row["payload"] or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORD_SCHEMA)
