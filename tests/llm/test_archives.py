"""Archives against the pages they were written from. All pages are made up here."""

import base64
import gzip
import hashlib
import os
import random
import re
import tempfile

import pytest

from aerolake.llm import archives

MARK = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nWARC/1.1"
HTML = {1: "<p>same</p>", 2: None, 3: "", 5: "<p>same</p>", 4: "<p>same</p>", 6: MARK, 7: MARK * 90, 8: "é▁𝄞" * 4000, 9: "x" * 50_000,
        10: "\r\n\r\n", 11: "0\r\n\r\n", 12: "é▁𝄞" * 4000, 13: "WARC/1.1\r\n" * 3}
SCHEMA = "page_id long, url string, html string, payload int, record_id int"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, None if i == 2 else f"http://a.example/{i} WARC/1.1\r\nX: y", h, 0, 0) for i, h in HTML.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least, segment", [(0, 1 << 14), (4, 700), (10 ** 6, 57)])
def test_pages_come_back_whole(spark, pages, least, segment):
    path = tempfile.mkdtemp(prefix="archives-") + "/warc"
    archives.write(pages, path, least, segment)
    found = {int(r.source_id): r for r in archives.read(spark, path).collect()}
    assert found.keys() == HTML.keys() and all(r.complete for r in found.values())
    ids = {r.record_id: i for i, r in found.items()}
    for i, html in HTML.items():
        first = min(j for j, other in HTML.items() if (other or "") == (html or "")) if len((html or "").encode()) >= least else i
        assert found[i].payload_digest == digest(html)
        if first == i:
            assert (found[i].record_type, found[i].payload.decode(), found[i].refers_to) == ("response", html or "", None)
        else:
            assert (found[i].record_type, found[i].payload, ids[found[i].refers_to]) == ("revisit", None, first)


def test_repeated_pages_and_pages_without_id(spark):
    rows = [(7, "u", "a" * 99, 0, 0)] * 3 + [(None, "u", "a" * 99, 0, 0), (None, "u", "b", 0, 0)]
    path = tempfile.mkdtemp(prefix="archives-") + "/warc"
    archives.write(spark.createDataFrame(rows, SCHEMA), path, segment=50)
    found = sorted((r.record_type, r.source_id or "", r.payload or b"") for r in archives.read(spark, path).collect())
    assert found == [("response", "", b"b"), ("response", "7", b"a" * 99), ("revisit", "", b""), ("revisit", "7", b""), ("revisit", "7", b"")]


def test_no_pages(spark, pages):
    path = tempfile.mkdtemp(prefix="archives-") + "/warc"
    archives.write(pages.limit(0), path)
    assert archives.read(spark, path).count() == 0


def test_damaged_records_are_told(spark, pages):
    """One segment is lost, one byte of another record is changed, and one segment is there twice."""
    path = tempfile.mkdtemp(prefix="archives-")
    archives.write(pages.filter("page_id in (7, 8, 9)"), f"{path}/warc", segment=5000)
    whole = b"".join(gzip.open(f"{path}/warc/{n}").read() for n in sorted(os.listdir(f"{path}/warc")) if n.endswith(".gz"))
    records = [r for r in re.split(rb"(?=WARC/1\.1\r\nWARC-Type: )", whole) if r]
    ids = {int(m[1]): re.search(rb"Record-ID: (\S+)", r)[1] for r in records if (m := re.search(rb"Page-ID: (\d+)", r))}
    lost = next(r for r in records if b"Origin-ID: " + ids[7] in r and b"Segment-Number: 2" in r)
    twice = next(r for r in records if b"Origin-ID: " + ids[8] in r)
    broken = next(r for r in records if b"Origin-ID: " + ids[9] in r)
    records = [r.replace(b"xxxx", b"xxyx", 1) if r is broken else r for r in records if r is not lost] + [twice]
    with open(f"{path}/damaged.warc", "wb") as out:
        out.write(b"".join(reversed(records)))
    found = {int(r.source_id): (r.complete, r.payload) for r in archives.read(spark, f"{path}/damaged.warc").collect()}
    assert found == {7: (False, None), 8: (True, HTML[8].encode()), 9: (False, None)}


def test_a_quoted_record_start_does_not_end_a_record(spark):
    """A record of another writer, whose body isn't in chunks."""
    http = b"HTTP/1.1 200 OK\r\n\r\n" + (MARK * 3).encode()
    path = tempfile.mkdtemp(prefix="archives-") + "/other.warc"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    with open(path, "wb") as out:
        out.write(b"".join(record % (i, len(http), http) for i in range(3)))
    found = archives.read(spark, path).collect()
    assert sorted(r.record_id for r in found) == ["<urn:a:0>", "<urn:a:1>", "<urn:a:2>"]
    assert {(r.complete, r.payload.decode()) for r in found} == {(True, MARK * 3)}
