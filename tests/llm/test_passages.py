"""Repeated passages: windows against brute force, and passages planted in made-up text."""

from __future__ import annotations

import random

import numpy as np

from incident_analytics.llm import passages

SCHEMA = "doc_id long, text string, start string, spans int"


def some_words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_compact_windows_hold_every_stretch_once():
    rng = np.random.default_rng(3)
    counts = np.array([30, 0, 7, 8, 55])
    hashes = mixed = rng.integers(0, 1 << 62, counts.sum()).astype(np.uint64) << np.uint64(1)
    hashes[40:50] = mixed[40]
    width, ends = 8, np.cumsum(counts)
    found = list(zip(*(x.tolist() for x in passages.compact_windows(hashes, counts, width))))
    for text, (end, n) in enumerate(zip(ends, counts)):
        own = hashes[end - n : end]
        for i in range(n):
            for j in range(i + width - 1, n):
                centre = i + int(np.argmin(own[i : j + 1]))
                covering = [w for w in found if w[0] == text and w[1] <= i <= w[2] <= j <= w[3]]
                assert [w[2] for w in covering] == [centre]
    assert all(right - left + 1 >= width for _, left, _, right in found)


def test_shared_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(11)
    passage, other = some_words(rng, 51), some_words(rng, 120)
    edited = other[:60] + ["edited"] + other[61:]
    rows = {}
    for i in range(60):
        body = some_words(rng, rng.choice([20, 80, 400]))
        at = rng.randrange(len(body))
        put = {0: passage, 1: other, 2: edited}.get(i % 5, []) if i < 40 else []
        rows[i * 10] = (body[:at], put, body[at:])
    texts = [(k, " ".join([*a, *p, *b]).capitalize(), None, 1) for k, (a, p, b) in rows.items()]
    texts += [(1001, None, "x", None), (1002, "", "x", 1), (None, texts[0][1], "x", 1), texts[0]]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    got = {r.doc_id: r for r in passages.documents_with_repeats(docs).collect()}
    with_passage = [k for k, (_, p, _) in rows.items() if p == passage]
    with_other = [k for k, (_, p, _) in rows.items() if p in (other, edited)]
    assert set(got) == {*with_passage, *with_other}
    for group, size in ((with_passage, 51), (with_other, 120)):
        for k in group:
            assert got[k].component_id == min(group)
            assert size <= got[k].n_repeated <= size + 2
            assert (got[k].n_removable > 0) == (k != min(group))
    clean = passages.remove_repeats(docs)
    assert clean.columns == docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert len(left) == len({t[0] for t in texts})
    for k, (a, p, b) in rows.items():
        whole = k == min(with_passage) or k == min(with_other) or not p
        words = left[k].lower().split()
        assert abs(len(words) - len(a + b) - (len(p) if whole else 0)) <= 2
    assert left[1001] is None and left[1002] == ""


def test_common_phrases_do_not_hide_a_shared_passage(spark):
    # Every phrase of the passage also stands in earlier, unrelated documents.
    rng = random.Random(5)
    rows = []
    for i in range(20):
        passage = some_words(rng, 60)
        for at in range(0, 60, 4):
            rows.append((len(rows), " ".join(some_words(rng, 60) + passage[at : at + 12] + some_words(rng, 60))))
        rows += [(10_000 + 2 * i + k, " ".join(some_words(rng, 40) + passage + some_words(rng, 40))) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r.kept_id, r.doc_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(10_000 + 2 * i, 10_001 + 2 * i) for i in range(20)}


def test_documents_are_linked_though_each_is_unlike_the_first(spark):
    # The first document has the shingles that every function ranks lowest in the shared passage.
    rng = random.Random(21)
    rows = []
    for i in range(30):
        passage = some_words(rng, 50)
        shingles, _ = passages.shingle_hashes([" ".join(passage).encode()])
        lowest = {int(np.argmin(passages.mix(shingles + np.uint64(f * 0xA24BAED4963EE407 % (1 << 64))))) for f in range(5)}
        kept = {at + k for at in lowest for k in range(passages.SHINGLE_WORDS)}
        stranger = [w if at in kept else f"x{rng.randrange(10**6)}" for at, w in enumerate(passage)]
        rows.append((i, " ".join(stranger)))
        rows += [(1_000 + 2 * i + k, " ".join(passage)) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r.kept_id, r.doc_id) for r in passages.repeated_passages(docs).collect()}
    assert {(1_000 + 2 * i, 1_001 + 2 * i) for i in range(30)} <= found
    assert all(kept >= 1_000 for kept, _ in found)


def test_texts_have_a_chosen_run_in_common_only_where_words_are_shared():
    rng = np.random.default_rng(4)
    run, counts = 12, np.full(2_000, 1_000)
    shingles = rng.integers(0, 1 << 63, counts.sum()).astype(np.uint64)
    shingles[5_300 : 5_300 + run] = shingles[900_100 : 900_100 + run]
    text, place, key = passages.chosen_runs(shingles, counts, run)
    assert (text == place // 1_000).all()
    # Every run of a text holds a chosen one, and of half a million only those of the shared run are equal.
    assert len(text) > 400_000 and np.diff(place)[np.diff(text) == 0].max() <= run - run // 2 + 1
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    assert set(place[np.isin(key, key[first[times > 1]])] // 1_000) == {5, 900}


def test_every_copy_in_a_document_is_found(spark):
    # In even groups the earlier document has the passage twice, in odd ones the later.
    rng = random.Random(8)
    rows = []
    for i in range(12):
        passage = some_words(rng, 60)
        for k in (0, 1):
            copies = [passage + some_words(rng, 70) for _ in range(1 + (i + k + 1) % 2)]
            rows.append((2 * i + k, " ".join(sum(copies, some_words(rng, 70)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = {r.doc_id: r for r in passages.documents_with_repeats(docs).collect()}
    finally:
        spark.conf.set(coalesce, before)
    for doc_id, text in rows:
        copies = 2 if len(text.split()) > 200 else 1
        assert len(got[doc_id].spans) == copies
        assert got[doc_id].n_removable == (60 * copies if doc_id % 2 else 0)


def test_common_passages_meet_length_and_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 60, 200)
    b = rng.integers(0, 1 << 60, 150)
    b[20:80] = a[100:160]
    assert [x[:4] for x in passages.common_passages(a, b, 46, 0.8)] == [(100, 160, 20, 80)]
    assert passages.common_passages(a, b, 61, 0.8) == []
    b[40:60] = 0
    assert passages.common_passages(a, b, 46, 0.8) == []


def test_candidates_without_a_dense_stretch_end_early(monkeypatch):
    rng = np.random.default_rng(7)
    a = np.arange(100)
    scattered = np.where(np.arange(100) % 4, a, -1)  # 75 shingles in common, none of it dense enough
    assert not passages.may_share_passage(a, scattered, 46, 8.0)
    assert not passages.may_share_passage(a, a[:0], 46, 8.0) and passages.may_share_passage(a, a[:46], 46, 8.0)
    pairs = [(a, np.where(rng.random(100) < share, -1, rng.permutation(a) if i % 5 == 0 else a)) for i in range(60) for share in (0, 0.05, 0.1, 0.12, 0.2)]
    early = [passages.common_passages(*pair, 46, 0.8) for pair in pairs]
    monkeypatch.setattr(passages, "may_share_passage", lambda *_: True)
    assert early == [passages.common_passages(*pair, 46, 0.8) for pair in pairs] and any(early) and not all(early)


def test_one_changed_word_does_not_split_a_passage():
    # A changed word changes five shingles; text on either side differs.
    rng = np.random.default_rng(2)
    for words in range(50, 96):
        size = words - 4
        for word in range(5, words - 5):
            a, b = rng.integers(0, 1 << 60, (2, size + 60))
            b[20 : 20 + size] = a[40 : 40 + size]
            b[20 + word - 4 : 20 + min(word + 1, size)] = rng.integers(0, 1 << 60, min(word + 1, size) - word + 4)
            found = passages.common_passages(a, b, 46, 0.8)
            assert len(found) == 1, (words, word)
            low, high, start, end, similarity = found[0]
            assert similarity >= 0.8 and low - 40 == start - 20 and high - low == end - start
            # At most the few words on the short side of an early or late change are left out.
            assert start - 20 <= 9 and 20 + size - end <= 9


def test_empty_table(spark):
    assert passages.documents_with_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def covered(rows):
    """Every pair of word places that a match covers, by documents."""
    out = set()
    for doc, left, centre, right, to, to_left, to_centre, to_right in zip(*(r.tolist() for r in rows)):
        before, after = min(centre - left, to_centre - to_left), min(right - centre, to_right - to_centre)
        out |= {(doc, to, centre + k, to_centre + k) for k in range(-before, after + 1)}
    return out


def test_merged_matches_cover_the_same_words():
    rng = np.random.default_rng(8)
    n = 3_000
    centre, shift = rng.integers(20, 120, n), rng.integers(-4, 5, n) * 3
    sides = [[c - rng.integers(0, 12, n), c, c + rng.integers(0, 12, n)] for c in (centre, centre - shift)]
    rows = [rng.integers(0, 4, n), *sides[0], rng.integers(5, 8, n), *sides[1]]
    merged, words = passages.merged_matches(rows), covered(rows)
    begins = [1 for doc, to, a, b in words if (doc, to, a - 1, b - 1) not in words]
    assert covered(merged) == words and len(merged[0]) == len(begins)
    assert [len(c) for c in passages.merged_matches([c[:0] for c in rows])] == [0] * 8


def test_every_pair_of_a_table_is_linked(spark, tables_dir):
    """Against all pairs of documents, compared shingle by shingle without any index."""
    docs = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    shingles, counts = passages.shingle_hashes([t for _, t in docs])
    own = np.split(shingles, np.cumsum(counts)[:-1])
    holders = {}
    for i, s in enumerate(own):
        for h in set(s.tolist()):
            holders.setdefault(h, []).append(i)
    common = {}
    for held in holders.values():
        for k, i in enumerate(held):
            for j in held[k + 1 :]:
                common[i, j] = common.get((i, j), 0) + 1
    width = passages.MIN_WORDS - passages.SHINGLE_WORDS + 1
    # A passage of this width and similarity has at least so many shingles in common.
    close = [pair for pair, n in common.items() if n >= 0.7 * width]
    linked = [(i, j) for i, j in close if passages.common_passages(own[i], own[j], width, passages.SIMILARITY)]
    group = {r.doc_id: r.component_id for r in passages.documents_with_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).collect()}
    missed = [(i, j) for i, j in linked if group.get(docs[i][0], -1) != group.get(docs[j][0], -2)]
    assert len(linked) > 150 and not missed, (len(linked), missed)
