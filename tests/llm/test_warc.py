"""Pages come back from archives as they went in."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import warc

KIND = "page_id long, url string, html string, digest string, size int"
LONG = "<p>The same page\r\n\r\nof many hosts</p>" * 50


def archive(spark, rows):
    folder = tempfile.mkdtemp(prefix="warc-")
    warc.write_archives(spark.createDataFrame(rows, KIND).repartition(3), f"{folder}/streams")
    return folder, warc.normalise_archives(spark, f"{folder}/streams", folder)


def test_round_trip_of_odd_pages(spark):
    rows = [(1, "https://a.example/", LONG, "mine", 1), (2, "https://b.example/", LONG, None, None), (3, None, LONG, None, None),
            (3, None, LONG, None, None), (4, "https://c.example/\r\nWARC-Type: forged", "short", None, None), (5, "u", "short", None, None),
            (6, "", None, None, None), (7, "u", "", None, None), (None, "é", LONG, None, None), (8, "u", "é🙂\n" * 400000, None, None),
            (9, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, None, None)]
    _, index = archive(spark, rows)
    got = warc.read_records(index).select(warc.page_of(F.col("record_id")).alias("page"), "record_type", warc.page_of(F.col("refers_to")).alias("to"),
                                          "payload_bytes", "payload_digest", "payload").collect()
    want = []
    for page, _, html, *_ in rows:
        payload = (html or "").encode()
        revisit = html == LONG and page != 3
        want.append((page, "revisit" if revisit else "response", 3 if revisit else None, len(payload), hashlib.sha1(payload).hexdigest(),
                     None if revisit else payload))
    assert sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got), key=repr) == sorted(want, key=repr)


def test_every_record_is_a_gzip_member_of_its_own(spark):
    _, index = archive(spark, [(i, f"https://a.example/{i}", f"page {i}", None, None) for i in range(50)])
    rows = index.orderBy("archive", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.archive, 0)
        ends[r.archive] = r.offset + r.length
        with open(r.archive.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            record = gzip.decompress(f.read(r.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and f"<{r.record_id}>".encode() in record
    assert len(rows) == 50 and all(os.path.getsize(a.removeprefix("file:")) == end for a, end in ends.items())


def test_archives_of_other_tools(spark):
    folder = tempfile.mkdtemp(prefix="warc-")
    os.mkdir(f"{folder}/streams")
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    with open(f"{folder}/streams/a.warc.gz", "wb") as f:
        f.write(gzip.compress(record) + gzip.compress(record * 2))
    got = warc.read_records(warc.normalise_archives(spark, f"{folder}/streams", folder)).collect()
    assert [(r.record_id, bytes(r.payload)) for r in got] == [("urn:x:1", b"hello")] * 3


def test_archive_that_ends_within_a_record(spark):
    folder = tempfile.mkdtemp(prefix="warc-")
    os.mkdir(f"{folder}/streams")
    with gzip.open(f"{folder}/streams/a.warc.gz", "wb") as f:
        f.write(b"WARC/1.1\r\nContent-Length: 100\r\n\r\nHTTP/1.1 200 OK")
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalise_archives(spark, f"{folder}/streams", folder)


def test_no_pages(spark):
    _, index = archive(spark, [])
    assert warc.read_records(index).collect() == []
