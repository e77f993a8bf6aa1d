"""WARC round trip of small pages, and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from incident_analytics.llm import warc

SCHEMA = "page_id long, url string, html string, payload int"


def test_round_trip(spark):
    texts = {1: "<p>a", 2: "<p>b\r\n\r\nWARC/1.1", 3: "<p>a", 9: "<p>a", 4: None, 5: "", 6: "é" * 300_000}
    rows = [(k, f"http://x.example/ {k}\n?q=é" if k != 5 else None, v, 0) for k, v in texts.items()] + [(None, "u", "x", 0)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = warc.write_archives(pages)
    assert sum(r.records for r in archives.collect()) == 7
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        data = (text or "").encode()
        r = got[k]
        original = max(i for i, t in texts.items() if (t or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.intact and r.refers_to == (None if k == original else original)
        assert (r.record_type, r.payload) == (("response", data) if k == original else ("revisit", None))
    whole = warc.read_archives(warc.write_archives(pages, min_revisit_bytes=5))
    assert {r.record_type for r in whole.collect()} == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0))).collect() == []


def test_damaged_archives():
    good = warc.record(1, "u", b"text", None, "2020-01-01T00:00:00Z")
    assert len(list(warc.records(io.BytesIO(good + good)))) == 2
    assert list(warc.records(io.BytesIO(b""))) == []
    with pytest.raises(EOFError):
        list(warc.records(io.BytesIO(good + good[:-30])))
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(gzip.compress(b"other\r\n\r\n"))))
