"""SimHash near-duplicates against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from incident_analytics.llm import simhash
from incident_analytics.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = max(len(words) - 2, min(len(words), 1))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(n)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > n)


def smallest_reachable(nodes, near):
    out = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and out[a] != out[b]:
                    out[a] = out[b] = min(out[a], out[b])
                    changed = True
    return out


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["É é", "A"]
    base = [rng.choices(words, k=rng.choice([3, 40, 300])) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One two", "one two three", "x " * 5000]
    for b in base:
        for _ in range(4):
            copy = list(b)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(b), " ".join(copy)]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) > 10


def test_large_shards_are_cut_without_losing_links(spark, monkeypatch):
    rng = random.Random(7)
    monkeypatch.setattr(simhash, "SHARD_PART", 20)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for c in centres for _ in range(90)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), radius=3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    expected = smallest_reachable(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 3)
    assert {p: found.get(p, p) for p in signed} == expected


def test_forest_search_finds_every_near_value():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 12, 400).astype(np.uint64)
    groups = np.sort(rng.integers(0, 5, 400))
    forest = simhash.BKForest(values, groups)
    found = {(int(q), int(n)) for a, b in forest.within(2, np.arange(400)) for q, n in zip(a, b)}
    assert found == {
        (i, j)
        for i in range(400)
        for j in range(400)
        if i != j and groups[i] == groups[j] and int(values[i] ^ values[j]).bit_count() <= 2
    }


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
    assert got == expected


def test_slices_of_a_text_count_as_one(monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["a", "Bc", "def", "\t", "x" * 40], k=k)) for k in (0, 1, 2, 3, 4, 50, 300)] + [" \n ", "one "]
    expected = [plain_fingerprint(t) for t in texts]
    for slice_bytes, held in ((1, 1), (7, 30), (50, 1_000)):
        monkeypatch.setattr(simhash, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(simhash, "HELD_HASHES", held)
        assert simhash.simhash([t.encode() for t in texts]).tolist() == expected
    assert len(simhash.simhash([])) == 0
