"""Licence notices against a word-by-word search."""

from __future__ import annotations

import random
import re

from incident_analytics.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, words string, starts int"


def brute_force(text):
    own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    at = lambda phrase: [i for i in range(len(own)) if own[i : i + len(phrase)] == phrase]
    places = [(t.label, at(t.phrase.split())) for t in licenses.BASE]
    base = [i for _, p in places for i in p]
    further = {t.label for t in licenses.FURTHER if at(t.phrase.split())}
    named = {label for label, p in places if p}
    return (len(own), len(base), min(base, default=None), max(base, default=None), ",".join(sorted(named)), ",".join(sorted(named | further)))


def test_notices_match_a_plain_search(spark):
    rng = random.Random(6)
    pieces = ["the", "MIT", "license", "The MIT License", "under", "under the MIT license", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "nc", "É", "\n", "x-y",
              "GNU General Public License, version 3", "version 2", "of", "public", "licensed under", "cc cc by nc nc", "mıt", "\x00"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(300)]
    texts += [None, "", " .", "the mit license " * 3000, "under the mit license " * 3000, "Released under the MIT License."]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = licenses.license_notices(spark.createDataFrame(rows + rows[:2] + [(None, "cc by nc", "", 1)], SCHEMA)).collect()
    assert len(got) == len(rows) + 3
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        assert tuple(by_id[i])[1:7] == brute_force(text)
        assert 0 <= by_id[i].score <= 1 and (by_id[i].score > 0) == bool(by_id[i].labels)
    assert by_id[len(texts) - 1].score == 1
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_licence_that_is_only_named_is_no_base_phrase(spark):
    texts = ["Released under the MIT License.", "The MIT License", "See the MIT license, not under it; under the MIT license."]
    got = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in got] == [(5, 1, 1, 1, "mit", "mit"), (3, 0, None, None, "", "mit"), (11, 1, 7, 7, "mit", "mit")]
