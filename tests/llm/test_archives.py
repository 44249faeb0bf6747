"""Archives written and read back, on made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlog.llm import archives

PAGES = [
    (1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, None, "<p>same</p>"),
    (3, "http://a/é\r\nx: y", "<p>é\r\n\r\n漢</p>\r\n\r\n"), (4, "http://a/4", None), (5, "http://a/5", ""),
    (6, "http://a/6", "x" * 3_000_000), (None, "http://a/7", "no id"), (8, "http://a/8", "twice"), (8, "http://a/8", "twice"),
]


@pytest.fixture(scope="module")
def index(spark):
    return archives.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"))


def test_round_trip(index):
    rows = archives.read_archives(index).collect()
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    assert len(rows) == len(PAGES)
    originals = {1: 9, 2: 9, 4: 5}
    for r in rows:
        body = html[r["page_id"]]
        assert r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r["refers_to"] == originals.get(r["page_id"])
        assert r["record_type"] == ("revisit" if r["page_id"] in originals else "response")
        assert r["payload"] == (None if r["page_id"] in originals else body)


def test_files_are_gzip_members_at_the_indexed_places(index):
    for r in index.collect():
        with open(r["file"].removeprefix("file:"), "rb") as f:
            f.seek(r["offset"])
            record = gzip.decompress(f.read(r["length"]))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")


def test_selected_records_and_small_reads(index):
    chosen = index.filter(F.col("page_id").isin(3, 6, 9))
    found = {r["page_id"]: r["payload"] for r in archives.read_archives(chosen, gap=0, span=1).collect()}
    assert found == {p[0]: p[2].encode() for p in PAGES if p[0] in (3, 6, 9)}


def test_short_payloads_are_not_shared_below_the_limit_and_empty_tables(spark):
    pages = spark.createDataFrame(PAGES[:3], "page_id long, url string, html string")
    assert {r["record_type"] for r in archives.write_archives(pages, least_revisit=100).collect()} == {"response"}
    assert archives.read_archives(archives.write_archives(pages.limit(0))).count() == 0
