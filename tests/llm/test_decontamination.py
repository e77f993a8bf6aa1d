"""Benchmark hits against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from incident_analytics.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n_hit string", "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(len(w) - size + 1, min(len(w), 1))):
            window = w[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item_id)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [4_000_000, 300])
def test_hits_match_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part_bytes)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(25)] + ["É", "née", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 30])))) for i in range(40)]
    items += [(90, None), (91, " .-"), (92, items[3][1]), (93, "w1 " * 14)]
    rows = []
    for i in range(120):
        body = rng.choices(vocabulary, k=rng.randrange(60))
        if i % 3:
            w = rng.choice(items[:40])[1].split()
            body[5:5] = w[rng.randrange(2) : len(w) - rng.randrange(2)]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(body).upper(), "clash"))
    rows += [(500, None, "x"), (501, "", "x"), (502, "w1 " * 3000, "x"), (None, rows[1][1], "x"), rows[4]]
    index = decontamination.positional_index(spark.createDataFrame(rows, DOCS).repartition(3))
    got = decontamination.benchmark_hits(index, spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows:
        r = by_id[doc_id]
        assert (r.n_words, r.n_hit, r.item_ids) == brute_force(text, items)


def test_proximity_and_filtering(spark):
    item = "the quick brown fox jumps over one very lazy dog"
    texts = [(1, item.replace("brown", "red brown").replace("very ", "")), (2, "a " + item), (3, "nothing of it"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    hits = decontamination.benchmark_hits(
        decontamination.positional_index(docs), spark.createDataFrame([(7, item)], ITEMS)
    )
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in hits.collect()} == {1: (0, []), 2: (10, [7]), 3: (0, []), 4: (0, [])}
    assert sorted(r.doc_id for r in decontamination.without_hits(docs, hits).collect()) == [1, 3, 4]
    swapped = spark.createDataFrame([(1, item.replace("very lazy", "lazy very"))], "doc_id long, text string")
    near = decontamination.benchmark_hits(decontamination.positional_index(swapped), spark.createDataFrame([(7, item)], ITEMS))
    assert [(r.n_hit, r.n_near) for r in near.collect()] == [(0, 10)]


def test_empty_tables_and_oversized_benchmark(spark, monkeypatch):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "")], DOCS)
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert decontamination.benchmark_hits(decontamination.positional_index(none), items).collect() == []
    index = decontamination.positional_index(one)
    assert decontamination.benchmark_hits(index, items.limit(0)).first().n_hit == 0
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 2)
    more = items.union(spark.createDataFrame([(2, "b"), (3, "c")], ITEMS))
    hits = decontamination.benchmark_hits(index, more).first()
    assert (hits.n_hit, hits.item_ids) == (2, [1, 2])


def test_few_shards_share_a_file_of_the_index(spark, monkeypatch):
    monkeypatch.setattr("incident_analytics.llm.batches.PIECE_BYTES", 100)
    docs = spark.createDataFrame([(i, "some words of a text " * 10, None) for i in range(40)], DOCS).coalesce(1)
    index = decontamination.positional_index(docs)
    per_file = [r["count"] for r in index.groupBy("_metadata.file_path").count().collect()]
    assert sum(per_file) == index.count() and max(per_file) <= 8
