"""Segments of small areas with a similar mix of offences (k-means)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import label_dictionary
from ..schema import CATEGORY_KIND
from ..workspace import stored

SEGMENTS = 5
# Areas that the first centres are looked for in, and attempts at it.
SAMPLE_AREAS = 20_000
ATTEMPTS = 10
# Done when at most this share of the areas would still change their segment.
STILL_MOVING = 0.001
MOST_ROUNDS = 300


def area_mixes(incidents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(lsoa_code, total_crimes, mix)``: the share of each listed category, and of all others, per area.

    Codes are compared without outer spaces and in upper case; rows without
    incidents or without a code are left out.
    """
    listed = [r[0] for r in label_dictionary(labels, CATEGORY_KIND).select("source_label").orderBy("source_label").collect()]
    category, value = F.col("major_category"), F.col("value")
    other = ~F.coalesce(category.isin(listed), F.lit(False)) if listed else F.lit(True)
    sums = [F.sum(F.when(is_one, value).otherwise(0)) for is_one in (*[category == c for c in listed], other)]
    return (
        incidents.filter((value > 0) & F.col("lsoa_code").isNotNull())
        .groupBy(F.upper(F.trim("lsoa_code")).alias("lsoa_code"))
        .agg(F.sum("value").alias("total_crimes"), F.array(*sums).alias("counts"))
        .select("lsoa_code", "total_crimes", F.transform("counts", lambda n: n / F.col("total_crimes")).alias("mix"))
    )


def _distances(centres: Sequence[Sequence[float]]) -> list[Column]:
    """Squared distance of ``mix`` to each centre."""
    squares = lambda centre: [(F.col("mix")[i] - float(c)) ** 2 for i, c in enumerate(centre)]
    return [sum(squares(centre), F.lit(0.0)) for centre in centres]


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Number, from 1, of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(d, F.lit(i)) for i, d in enumerate(_distances(centres), 1)]))["col2"]


def first_centres(mixes: np.ndarray, k: int) -> np.ndarray:
    """The best of several k-means runs over a sample, each begun from mixes far apart."""
    rng = np.random.default_rng(0)
    best, least = mixes[:1], np.inf
    for _ in range(ATTEMPTS):
        centres = mixes[rng.integers(len(mixes))][None]
        for _ in range(k - 1):
            apart = ((mixes[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if apart.sum() == 0:
                break
            centres = np.vstack((centres, mixes[rng.choice(len(mixes), p=apart / apart.sum())]))
        own = None
        for _ in range(MOST_ROUNDS):
            apart = ((mixes[:, None] - centres) ** 2).sum(axis=2)
            before, own = own, apart.argmin(axis=1)
            if before is not None and (before == own).all():
                break
            centres = np.stack([mixes[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        if apart.min(axis=1).sum() < least:
            best, least = centres, apart.min(axis=1).sum()
    return best


def settled_centres(mixes: DataFrame, centres: list[list[float]], k: int) -> list[list[float]]:
    """Move ``centres`` to the means of their areas until the areas stay where they are.

    Each round is one pass that returns a row per segment.  A segment that has
    lost all its areas starts again from the mix farthest from all others.
    """
    previous = None
    for _ in range(MOST_ROUNDS):
        moved = _nearest(centres) != _nearest(previous) if previous else F.lit(True)
        means = [F.avg(F.col("mix")[i]) for i in range(len(centres[0]))]
        rows = mixes.groupBy(_nearest(centres)).agg(F.count("*").alias("areas"), F.count_if(moved).alias("moved"), F.array(*means).alias("mean")).collect()
        if previous and sum(r["moved"] for r in rows) <= STILL_MOVING * sum(r["areas"] for r in rows):
            return previous
        complete = len(rows) == k
        previous, centres = centres if complete else None, [r["mean"] for r in sorted(rows, key=lambda r: r[0])]
        while len(centres) < k:
            centres.append(mixes.agg(F.max_by("mix", F.array_min(F.array(*_distances(centres))))).first()[0])
    return centres


def area_segments(incidents: DataFrame, labels: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """``(lsoa_code, total_crimes, segmento)``: one of ``k`` segments for every area with incidents.

    Areas lie nearest to the mean mix of their own segment, but for the few that
    would still move.  With fewer than ``k`` different mixes, areas share a
    segment exactly when their mixes are equal.
    """
    mixes = stored(area_mixes(incidents, labels), "area-mixes")
    different = [r[0] for r in mixes.select("mix").distinct().limit(k).collect()]
    if len(different) == k:
        sample = mixes.orderBy(F.xxhash64("lsoa_code"), "lsoa_code").limit(SAMPLE_AREAS).select("mix").toPandas()
        different = settled_centres(mixes, first_centres(np.stack(sample["mix"]), k).tolist(), k)
    segment = _nearest(different) if different else F.lit(1)
    return mixes.select("lsoa_code", "total_crimes", segment.cast("bigint").alias("segmento"))
