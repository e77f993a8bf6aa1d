"""The chain's marginals against enumeration, and training on made-up labelled text."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from incident_analytics.llm import toxicity


def test_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    counts = np.array([5, 0, 1, 7])
    unary, pairs = rng.normal(size=13), rng.normal(size=(2, 2))
    chain, place = toxicity.chains(counts)
    got, joint = toxicity.marginals(unary, chain, place, pairs)
    expected, expected_joint = [], np.zeros((2, 2))
    for u in np.split(unary, np.cumsum(counts)[:-1]):
        if not len(u):
            continue
        paths = np.array(list(itertools.product((0, 1), repeat=len(u))))
        weight = np.exp(paths @ u + sum(pairs[paths[:, i], paths[:, i + 1]] for i in range(len(u) - 1)))
        weight /= weight.sum()
        expected += list(weight @ paths)
        for i in range(len(u) - 1):
            np.add.at(expected_joint, (paths[:, i], paths[:, i + 1]), weight)
    assert np.allclose(got, expected) and np.allclose(joint, expected_joint)


def test_held_out_documents_are_told_apart(spark):
    # Invented words stand for insults.
    rng = random.Random(8)
    common, insults = [f"w{i}" for i in range(400)], ["grumblad", "snorkfex", "blatzig"]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(common, k=rng.randrange(5, 90)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "en", "er"]))
        rows.append((i, " ".join(words).title(), 0.5))
        labels.append((i, toxic))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (1002, "é grumblad! ok Snorkfexen", 0.5), (None, "w1", 0.5), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = toxicity.train(docs, spark.createDataFrame(labels + [(5000, None)], "doc_id long, toxic int"), F.col("doc_id") % 3 != 1)
    got = toxicity.scored(docs, model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    held_out = [i for i in range(600) if i % 3 == 1]
    right = sum((by_id[i].score >= toxicity.THRESHOLD) == labels[i][1] for i in held_out)
    assert right / len(held_out) > 0.97
    assert by_id[1000].score < 0.5 and by_id[1001].score < 0.5
    assert (by_id[1002].span_starts, by_id[1002].span_ends) == ([2, 15], [10, 25])


def test_training_without_toxic_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"), F.lit(True))
    assert all(r.score < 0.1 for r in toxicity.scored(docs, model).collect())
    assert toxicity.scored(docs.limit(0), model).count() == 0
