"""What the corpus jobs return for small tables, restated in plain Python."""

from __future__ import annotations

import base64
import hashlib

from incident_analytics.llm import jobs


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_contamination(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"a {passage} b"), (2, "clean"), (3, None), (4, f"two words, {passage}")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(9, passage), (10, "two words"), (11, passage), (12, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:6] for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    # Ids are joined in the order of their decimal text: 10 before 9.
    assert got == {
        1: (14, 12, 2, sha256("11,9"), True),
        2: (1, 0, 0, sha256(""), False),
        3: (0, 0, 0, sha256(""), False),
        4: (14, 14, 3, sha256("10,11,9"), True),
    }


def test_archived_pages(spark, tmp_path):
    pages = [(1, "http://a.example/", "same"), (2, "http://b.example/", "same"), (3, None, "é"), (4, "http://c.example/", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:5] for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert got == {
        1: (4, digest("same"), "revisit", 2),
        2: (4, digest("same"), "response", None),
        3: (2, digest("é"), "response", None),
        4: (0, digest(""), "response", None),
    }


def test_near_duplicate_documents(spark, tmp_path):
    docs = [(5, "one two three four"), (3, "One two  three four"), (8, ""), (9, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert {i: r.component_id for i, r in got.items()} == {5: 3, 3: 3, 8: 8, 9: 8}
    assert got[8].fingerprint == "0" * 16 and got[5].fingerprint == got[3].fingerprint
    assert len(got[5].fingerprint) == 16 and got[5].fingerprint == got[5].fingerprint.lower()
