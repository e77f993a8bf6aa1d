"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from incident_analytics.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, query, k=10):
    near = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return near[:k]


def test_neighbours_and_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    vectors = {i: (centres[i % 30] + 0.6 * rng.normal(size=24)).astype(np.float32).astype(float) for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 930)}  # ties
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(2000 + 20 * i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows + [(None, [1.0] * 24, "x"), rows[20]], SCHEMA)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for q, near in found.items():
        assert near == sorted(near)
        assert all(s == brute_force({q: vectors[q], i: vectors[i]}, q)[0][0] for s, i in near)
        hits += len(set(near) & set(brute_force(vectors, q)))
    assert hits / (10 * len(found)) >= 0.9
    assert [i for _, i in found[0]] == list(range(900, 910))


def test_recall_on_mixed_lengths(spark):
    rng = np.random.default_rng(4)
    # Short vectors are nearest to long ones, whatever the angle.
    lengths = np.where(np.arange(1500) % 2 == 0, 1.0, 0.3)
    units = rng.normal(size=(1500, 128))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = {i: v for i, v in enumerate(units * lengths[:, None])}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 30 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(near & {i for _, i in brute_force(vectors, q)}) for q, near in found.items())
    assert len(found) == 50 and hits / 500 >= 0.9, hits


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i + 1), 1.0], "") for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_only_bucket_sizes_are_broadcast(spark, capsys):
    filed = spark.createDataFrame([(0, 1, i, [1.0, float(i)]) for i in range(5)], "at int, bucket int, vec_id long, vector array<double>")
    found = neighbours._in_blocks(filed.filter("vec_id = 0"), filed, 2)
    assert [r.vec_id for r in found.orderBy("score").collect()] == [1, 2]
    capsys.readouterr()
    found.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and all("rightHint=(strategy=broadcast)" in line for line in joins)
