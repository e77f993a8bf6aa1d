"""Area segments: every area is nearest to its own segment's centre."""

from __future__ import annotations

import math

import numpy as np
import pytest

from incident_analytics import jobs
from incident_analytics.operators import segments
from incident_analytics.schema import INCIDENTS_SCHEMA, LABELS_SCHEMA
from incident_analytics.sources import tables

# Made-up dictionary of three categories.
LABELS = [(i, "categoria_principal", c, c) for i, c in enumerate("ABC")] + [(9, "subcategoria", "D", "D")]


def misplaced(mixes, segment):
    """Areas nearer to the recomputed centre of another segment than to their own."""
    codes = sorted(mixes)
    points, own = np.array([mixes[c] for c in codes]), np.array([segment[c] for c in codes])
    numbers = sorted(set(own.tolist()))
    centres = np.array([points[own == s].mean(axis=0) for s in numbers])
    apart = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    mine = apart[np.arange(len(points)), np.searchsorted(numbers, own)]
    return int((apart.min(axis=1) < mine - 1e-6).sum())


def mixes_of(spark, folder):
    """Shares per area, summed here in plain Python."""
    listed = [r.source_label for r in tables.read_labels(spark, folder).collect() if r.label_kind == "categoria_principal"]
    counts = {}
    for code, _, category, _, value, _, _ in tables.read_incidents(spark, folder).collect():
        if value and value > 0 and code is not None:
            own = counts.setdefault(code.strip(" ").upper(), [0] * (len(listed) + 1))
            own[listed.index(category) if category in listed else -1] += value
    return {c: [n / sum(own) for n in own] for c, own in counts.items()}, {c: sum(own) for c, own in counts.items()}


@pytest.mark.parametrize("sample", [segments.SAMPLE_AREAS, 12])
def test_areas_are_nearest_to_their_own_segment(spark, tables_dir, monkeypatch, sample):
    monkeypatch.setattr(segments, "SAMPLE_AREAS", sample)
    mixes, totals = mixes_of(spark, tables_dir)
    rows = jobs.area_segments(spark, tables_dir).collect()
    assert {r.lsoa_code: r.total_crimes for r in rows} == totals and len(rows) == len(totals)
    assert {r.segmento for r in rows} == {1, 2, 3, 4, 5}
    assert misplaced(mixes, {r.lsoa_code: r.segmento for r in rows}) <= math.ceil(0.02 * len(rows))


def segments_of(spark, areas, k=5):
    rows = [(code, "x", category, "y", n, 2010, 1) for code, mix in areas.items() for category, n in mix.items()]
    base = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    return {r.lsoa_code: r.segmento for r in segments.area_segments(base, spark.createDataFrame(LABELS, LABELS_SCHEMA), k).collect()}


def test_few_different_mixes(spark):
    areas = {f"Q{i}": {"A": 1 + i} for i in range(7)} | {" q0 ": {"A": 2}, "R": {"A": 1, "B": 2}, "S": {"A": 10, "B": 20}, "T": {"D": 1, None: 1}, "U": {"E": 5}}
    got = segments_of(spark, areas | {None: {"C": 1}, "V": {"C": 0}})
    assert set(got) == {*(f"Q{i}" for i in range(7)), *"RSTU"}
    assert len({got[f"Q{i}"] for i in range(7)}) == 1 and got["R"] == got["S"] and got["T"] == got["U"] and len(set(got.values())) == 3


def test_an_emptied_segment_starts_again(spark):
    mixes = [[i / 40, 1 - i / 40] for i in range(40)]
    df = spark.createDataFrame([(m,) for m in mixes], "mix array<double>")
    # Two of the three centres lie where no area is nearest to them.
    centres = segments.settled_centres(df, [[0.5, 0.5], [9.0, 9.0], [8.0, 8.0]], 3)
    own = np.argmin(((np.array(mixes)[:, None] - np.array(centres)) ** 2).sum(axis=2), axis=1)
    assert len(set(own.tolist())) == 3


def test_no_areas(spark):
    assert segments_of(spark, {"A": {"A": 0}}) == {}
