"""Language prediction on held-out made-up text."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from incident_analytics.llm import language

SYLLABLES = {"aa": ["lo", "ra", "mi", "ñu"], "bb": ["sch", "ung", "ei", "ra"], "cc": ["lo", "th", "ing", "wy"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(700):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(rng.choice([8, 40, 300]))]
        rows.append((i, " ".join(words), lang, "x"))
    rows += [(1000, None, "aa", "x"), (1001, "12 .,", "aa", "x"), (1002, "", None, "x"), (None, "lora", "aa", "x"), rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs, F.col("doc_id") % 5 != 0)
    assert model.names == list(SYLLABLES)
    got = language.predicted(docs, model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    right = [by_id[i].lang_pred == rows[i][2] for i in range(0, 700, 5)]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None, "")], SCHEMA)
    assert language.train(docs, F.lit(True)) is None
    assert [r.lang_pred for r in language.predicted(docs, None).collect()] == ["und"]
    assert language.predicted(docs.limit(0), None).count() == 0
