"""Hard negatives against brute force, and the curve that orders the blocks."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_analytics.llm import hard_negatives
from incident_analytics.llm.hard_negatives import hilbert_places, score_range

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, anchor, positives=5, negatives=3):
    """Everything over all rows, with Python's own integers."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for a, v, label in whole:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in whole if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return out


@pytest.mark.parametrize("dims,bits", [(2, 2), (2, 4), (3, 2), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    places = [p.tobytes() for p in hilbert_places(cells, bits)]
    assert len(set(places)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_no_score_leaves_its_range():
    rng = np.random.default_rng(5)
    anchors, rows = rng.integers(-90, 90, (40, 7)), rng.integers(-50, 120, (60, 7))
    least, most = score_range(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (scores >= least).all() and (scores <= most).all()


def test_same_as_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 9))
    rows = [(i, (centres[i % 6] + 0.5 * rng.normal(size=9)).round(2).tolist(), int(i * 7 % 4)) for i in range(700)]
    rows += [(i, rows[40][1], i % 2) for i in range(1000, 1150)]  # many copies of one vector: ties
    rows += [(1201, [1e5] * 9, 1), (1202, [-1e5] * 9, 2), (1203, [1.0], 1), (1250, [], 0), (1210, [0.0] * 9, 3)]
    odd = [(None, [1.0] * 9, 1), (2000, None, 1), (2050, [1.0] * 9, None), (2100, [None] * 9, 1), (2150, [math.nan] * 9, 1), (2200, [math.inf] * 9, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    padded = [(i, v + [0.0] * (9 - len(v)), label) for i, v, label in rows]
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(padded, lambda i: i % 10 == 0))


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.75, 1.0], 2, "")], SCHEMA)
    mine = lambda rows: [tuple(r) for r in hard_negatives.hard_negatives(rows, F.col("vec_id") == 0).collect()]
    assert mine(df) == [(0, 1, 1, 2, 65536, 49152)]
    assert mine(df.filter("vec_id != 1")) == [] and mine(df.filter("vec_id != 0")) == [] and mine(df.limit(0)) == []
