"""Runs against a plain search through all periods."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from incident_analytics.llm import periodic_runs
from incident_analytics.llm.periodic_runs import lyndon_lengths


def all_runs(words, least=24, periods=3):
    """Every period in turn; a shorter period of the same stretch rules out its multiples."""
    found, n = {}, len(words)
    for p in range(1, n // periods + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(least, periods * p):
                found.setdefault((i, length), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def is_lyndon(word):
    return all(word < word[i:] for i in range(1, len(word)))


def test_longest_lyndon_words():
    texts = [w for n in range(1, 8) for w in itertools.product(range(3), repeat=n)]
    texts += [tuple(t) for t in np.random.default_rng(1).integers(0, 2, (60, 25)).tolist()]
    for text in texts:
        for descending in (False, True):
            own = tuple(-x for x in text) if descending else text
            longest = [max(j - i for j in range(i + 1, len(text) + 1) if is_lyndon(own[i:j])) for i in range(len(text))]
            assert lyndon_lengths(np.array(text), descending).tolist() == longest


def made_up_texts():
    """Periodic stretches with changed words, inside other words."""
    rng = np.random.default_rng(6)
    for i in range(150):
        words = []
        for _ in range(int(rng.integers(1, 5))):
            root = rng.integers(0, [2, 4, 50][i % 3], int(rng.integers(1, 14))).tolist()
            part = (root * 12)[: int(rng.integers(1, 90))]
            if rng.random() < 0.5:
                part[int(rng.integers(len(part)))] = 99
            words += part + rng.integers(0, 400, int(rng.integers(0, 12))).tolist()
        yield words
    for letters in ("a", "ab", "aab"):
        yield list(letters * 20)
        yield list(letters * 7)
    nested = ["a"] * 30 + ["b"]
    yield nested * 4 + ["c"] + nested * 3
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])


def test_same_as_trying_every_period(spark):
    separators = [" ", "\n", "\t ", "\x0b", "\r\n"]
    texts = [[f"w{w}é" for w in words] for words in made_up_texts()]
    rows = [(i, "".join(w + separators[(i + k) % 5] for k, w in enumerate(words)), "x") for i, words in enumerate(texts)]
    rows += [(9000, None, "x"), (9001, "", "x"), (9002, "    " * 30, "x"), (9003, " a" * 23, "x"), (3, rows[3][1], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, starts string").repartition(3)
    got = periodic_runs.periodic_runs(df).collect()
    assert len(got) == len(rows)
    by_id = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    some = 0
    for r in got:
        words, expected = by_id[r.doc_id], all_runs(by_id[r.doc_id])
        assert list(zip(r.starts, r.lengths, r.periods)) == expected, r.doc_id
        dropped = {k for s, length, p in expected for k in range(s + p, s + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped) and r.n_words == len(words)
        some += len(expected)
    assert some > 100


@pytest.mark.parametrize("period", [1, 700, 6_000])
def test_long_texts(period):
    rng = np.random.default_rng(0)
    text = np.concatenate((rng.integers(0, 900, 500), np.tile(rng.permutation(period), 20_000 // period), [-5]))
    found = periodic_runs.runs(text)
    assert (500, 20_000 // period * period, period) in found or found[0][1] > 20_000 // period * period


def test_no_rows(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
