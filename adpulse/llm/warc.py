"""Web pages as WARC archives, and a reader that salvages what damaged archives still hold.

Each record is a gzip member of its own, as archives have it, so a damaged
record costs no other.  Spark's text writer lays the members down, with an
empty member (which readers skip) between them, so files are committed like
any other output and no task needs a path of its own.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

_BETWEEN = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_MEMBER, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.")


@dataclass
class Found:
    """A record, or (with a reason) a stretch of bytes that holds none."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    reason: str | None = None


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at `at` and where it ends."""
    stream, out = zlib.decompressobj(31), []
    while not stream.eof:
        if at >= len(data):
            raise ValueError("the member is cut off")
        piece = data[at:at + 65_536]
        out.append(stream.decompress(piece))
        at += len(piece) - len(stream.unused_data)
    return b"".join(out), at


def _parse(data: bytes | memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record whose version line is at `at`: headers, block and end."""
    if bytes(data[at:at + 7]) != _VERSION:
        raise ValueError("no version line")
    size = 4_096
    while (cut := (head := bytes(data[at:at + size])).find(_END)) < 0:
        if at + size >= len(data):
            raise ValueError("the headers do not end")
        size *= 4
    headers = {}
    for line in head[:cut].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("a header has no name")
        headers[name.lower()] = value.strip()
    if not re.fullmatch(r"[0-9]+", headers.get("content-length", "")):
        raise ValueError("no content length")
    begin = at + cut + 4
    end = begin + int(headers["content-length"])
    if bytes(data[end:end + 4]) != _END:
        raise ValueError("the block does not end where it should")
    block = bytes(data[begin:end])
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise ValueError("the block's digest differs")
    return headers, block, end + 4


def salvage(archive: bytes) -> Iterator[Found]:
    """All records of an archive, compressed or not, and every gap between them.

    Where a record fails a check, the search goes on at the next gzip member
    or version line that begins a sound record.  A gzip member may hold several
    records; they and the gaps between them carry the member's offset and length.
    """
    data, at, lost, reason = memoryview(archive), 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 3] == _MEMBER:
                content, end = _inflate(data, at)
                found = [replace(x, offset=at, length=end - at) for x in salvage(content)]
                if found and all(x.reason for x in found):
                    raise ValueError(found[0].reason)
            else:
                headers, block, end = _parse(data, at)
                found = [Found(at, end - at, headers, block)]
        except (ValueError, zlib.error) as problem:
            lost, reason = (at, str(problem)) if lost is None else (lost, reason)
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Found(lost, at - lost, reason=reason)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Found(lost, at - lost, reason=reason)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 100, records_per_file: int = 20_000) -> None:
    """Writes a record per row of `pages` (page_id, url, html) to the folder `path`, which must not exist.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    smallest page_id is a response and the others revisit it.  Null html is an
    empty payload, a null url leaves the target out.  Rows that repeat the
    smallest page_id with the same payload are all responses, and so are pages
    whose copies all lack an id.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("rank"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    long_enough = rows.where(F.octet_length("payload") >= least_bytes)
    copies = long_enough.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first").cast("string").alias("first"))
    marked = rows.drop("rank").join(copies, "digest", "left")
    date = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, payload, digest, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "first"))):
                revisit = first is not None and first != page
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                block += b"" if revisit else payload
                head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page or ''}>", f"WARC-Date: {date}"]
                if url is not None:
                    head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
                if revisit:
                    head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
                head += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
                         "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
                stream = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.append(stream.compress("\r\n".join(head).encode("utf-8", "replace") + _END + block + _END) + stream.flush())
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    records = marked.mapInArrow(pack, "record binary").select(F.col("record").cast("string").alias("value"))
    (records.write.option("lineSep", _BETWEEN.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", records_per_file).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row per record and per gap of the archives in a folder.

    Columns: file, offset, length (bytes in the file), reason (null for
    records, else why the bytes are set aside), record_type, record_id,
    refers_to, target_uri, payload_digest, payload_bytes (of the full payload,
    also for revisits) and payload.  An archive is read as a whole, so it must
    fit a task's memory.
    """
    schema = ("file string, offset long, length long, reason string, record_type string, record_id string, refers_to string, "
              "target_uri string, payload_digest string, payload_bytes long, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def rows(file: str, content: bytes) -> Iterator[tuple]:
        for x in salvage(content):
            if x.reason is not None:
                yield file, x.offset, x.length, x.reason, *[None] * 7
                continue
            h = x.headers
            http, split, payload = x.block.partition(_END)
            if not h.get("content-type", "").startswith("application/http"):
                http, payload = b"", x.block
            said = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
            size = int(said[1]) if said and h.get("warc-type") == "revisit" else len(payload)
            yield (file, x.offset, x.length, None, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri"),
                   h.get("warc-payload-digest"), size, payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for row in rows(file.as_py(), content.as_py()):
                    held.append(row)
                    size += len(row[-1] or b"")
                    if size > 8 << 20 or len(held) >= 5_000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)
