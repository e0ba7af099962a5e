"""Web pages in WARC files: written in segments, and put together again when read.

A record holds an HTTP response whose body is framed in chunks. Long ones are
cut into segments: the first carries the record's headers, the others are
continuation records that name the first as their origin. Reading groups the
continuation records by origin, orders them by number, checks the total length
and takes the body out of its chunks. A page whose payload another page has too
is only a revisit record that refers to that page's record.

Spark's text source splits archives into records, so archives of any size are
read a record at a time, compressed or not.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.operators.joins import bounded_broadcast
from aerolake.sources.tables import in_table_order

VERSION, END = b"WARC/1.1\r\n", b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES, SEGMENT_BYTES = 1 << 13, 1 << 14
#: Records that a task holds at a time.
BATCH = 256
RECORD_FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("source_id", pa.string()),
                           ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("complete", pa.bool_())])
SEGMENT_FIELDS = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("total", pa.int64()), ("head", pa.binary()), ("block", pa.binary())])
RECORD = "record_id string, record_type string, uri string, source_id string, refers_to string, payload binary, payload_digest string, complete boolean"


def to_chunks(body: bytes) -> bytes:
    """``body`` in chunked transfer framing. A chunk ends inside every version mark, so that no block looks like a record's start."""
    cuts = {*range(0, len(body), CHUNK_BYTES), len(body), *(m.end() - 3 for m in re.finditer(re.escape(VERSION[:-2]), body))}
    places = sorted(cuts)
    return b"".join([b"%x\r\n%b\r\n" % (b - a, body[a:b]) for a, b in zip(places, places[1:])] + [b"0\r\n\r\n"])


def from_chunks(framed: bytes) -> bytes | None:
    """The body of a chunked message; None where the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        size = framed[at:line].split(b";")[0].strip()
        if line < 0 or not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        at = line + 2 + int(size, 16)
        if at == line + 2:
            return b"".join(parts)
        if framed[at:at + 2] != b"\r\n":
            return None
        parts.append(framed[line + 2:at])
        at += 2


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(fields: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def _segments(page: dict, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page."""
    uri = page["uri"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["uri"])
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.UUID(page['record'])}>", "WARC-Date": date, "WARC-Target-URI": uri,
            "Page-ID": page["source_id"], "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}", "Content-Type": "application/http;msgtype=response"}
    if page["first"] != page["record"]:
        head |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<urn:uuid:{uuid.UUID(page['first'])}>"}
        yield VERSION + _header({**head, "Content-Length": len(HTTP_HEAD)}) + HTTP_HEAD
        return
    block = HTTP_HEAD + to_chunks(page["payload"])
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) > 1:
        head["WARC-Segment-Number"] = 1
    yield VERSION + _header({**head, "Content-Length": len(parts[0])}) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield VERSION + _header({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.UUID(page['record']), str(number))}>", "WARC-Date": date,
            "WARC-Target-URI": uri, "WARC-Segment-Origin-ID": head["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None, "Content-Length": len(part)}) + part


def write(pages: DataFrame, path: str, least_revisit: int = 0, segment: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, html) to gzip-compressed WARC files in the new folder ``path``.

    Of pages with the same payload of at least ``least_revisit`` bytes, that
    with the smallest page_id is a response record and the others revisit it;
    shorter payloads are always stored. Null html is an empty payload. Of rows
    that repeat the smallest page_id, the first stored is the response. Rows
    without page_id come after all others. Blocks of more than ``segment``
    bytes are cut into segments of that size. Pages that aren't read from files
    are stored first, so that their rows have a lasting order.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html")
    rows = in_table_order(pages if pages.inputFiles() else stored(pages)).select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("_sha1"),
        F.struct(F.col("page_id").isNull().alias("last"), "page_id", "_order").alias("_row"))
    repeated = (rows.filter(F.length("payload") >= least_revisit).groupBy("_sha1")
                .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    named = rows.join(bounded_broadcast(repeated), "_sha1", "left").select(
        F.col("page_id").cast("string").alias("source_id"), F.col("url").alias("uri"), "payload",
        F.md5(F.to_json("_row")).alias("record"), F.md5(F.to_json(F.coalesce("_first", "_row"))).alias("first"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                records = [r for page in batch.slice(start, BATCH).to_pylist() for r in _segments(page, date, segment)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).view(pa.string())], names=["value"])

    named.mapInArrow(apply, "value string").write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(fields: dict[str, str], block: bytes, complete: bool) -> dict:
    """What a whole record says; a payload that is broken or doesn't have its digest is null."""
    payload, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("warc-type") != "revisit":
        http, _, payload = block.partition(END)
        if complete and re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", http):
            payload = from_chunks(payload)
        complete = complete and payload is not None and digest in (None, payload_digest(payload))
        payload, digest = (payload, payload_digest(payload)) if complete else (None, digest)
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
            "source_id": fields.get("page-id"), "refers_to": fields.get("warc-refers-to"), "payload": payload, "payload_digest": digest, "complete": complete}


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes, bytes, bool]]:
    """Fields, header, block and completeness of each record. A block that quotes a record's start
    comes in several values, one after another."""
    rest = b""
    for value in (v.as_py() for batch in batches for v in batch.column("value")):
        rest = rest + END + VERSION + value if rest else value.removeprefix(VERSION)
        while rest:
            head, _, block = rest.partition(END)
            size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            if size and len(block) < int(size[1]):
                break
            if size:
                yield _fields(head), head, block[:int(size[1])], True
            rest = block[int(size[1]):].lstrip(b"\r\n").removeprefix(VERSION) if size else b""
    if rest:
        head, _, block = rest.partition(END)
        yield _fields(head), head, block, False


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while ready := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_pylist(ready, schema=schema)


def _undivided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that aren't cut into segments."""
    return _in_batches((_record(fields, block, complete) for fields, _, block, complete in _split(batches)
                        if "warc-segment-number" not in fields and fields.get("warc-type") in ("response", "revisit")), RECORD_FIELDS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with the record they belong to; the first also has that record's header."""
    def rows() -> Iterator[dict]:
        for fields, head, block, complete in _split(batches):
            if complete and "warc-segment-number" in fields:
                number, total = int(fields["warc-segment-number"]), fields.get("warc-segment-total-length")
                yield {"origin": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"), "number": number,
                       "total": total and int(total), "head": head if number == 1 else None, "block": block}
    return _in_batches(rows(), SEGMENT_FIELDS)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from their segments, in order of number."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = b"".join(part["block"] for part in row["parts"])
                unbroken = [part["number"] for part in row["parts"]] == list(range(1, len(row["parts"]) + 1))
                yield _record(_fields(row["head"] or b""), block, unbroken and len(block) == row["total"])
    return _in_batches(rows(), RECORD_FIELDS)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All response and revisit records of the archives in ``path``: record_id, record_type, uri, source_id (the page's id as
    text), refers_to, payload, payload_digest and complete.

    ``complete`` is false, and payload null, where segments are missing, the
    total length differs, or the chunks or the digest are broken. Revisits have
    no payload. A segment that the archives hold twice counts once.
    """
    records = spark.read.option("lineSep", (END + VERSION).decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    joined = records.mapInArrow(_parts, "origin string, number bigint, total bigint, head binary, block binary").groupBy("origin").agg(
        F.max("total").alias("total"), F.max("head").alias("head"), F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"))
    return records.mapInArrow(_undivided, RECORD).unionByName(joined.mapInArrow(_reassembled, RECORD))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` (record_id, refers_to, source_id, payload_bytes and any others) where revisits have the
    payload_bytes of the record they refer to, and its source_id as ``first_source_id``."""
    named = records.select("refers_to").filter("refers_to is not null").distinct()
    firsts = records.select(F.col("record_id").alias("refers_to"), F.col("source_id").alias("first_source_id"),
                            F.col("payload_bytes").alias("_bytes")).join(named, "refers_to", "left_semi")
    return records.join(bounded_broadcast(firsts), "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes")
