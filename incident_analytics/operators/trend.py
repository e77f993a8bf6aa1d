"""Lasting shifts in the level of monthly incidents.

Each series is first freed of its season.  It is then cut into runs of months so
that all months lie as close as possible to the median of their run, where every
further run has to be worth a penalty.  Medians and plain distances let single
unusual months pass, and the penalty grows with the ordinary change from month
to month.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .series import monthly_series, with_calendar

SERIES = ("bairro", "categoria_principal")
# Months that a level has to last.
LEAST_MONTHS = 12
# A further run costs this many ordinary monthly changes, and this much at least.
PENALTY_CHANGES = 8
LEAST_PENALTY = 8.0
# Series cut at the same time.
SERIES_AT_ONCE = 64


def without_season(totals: np.ndarray, first_month: int) -> np.ndarray:
    """Totals less the median of their month of the year, plus that of all months."""
    out = totals + np.median(totals, axis=1, keepdims=True)
    month = (first_month + np.arange(totals.shape[1])) % 12
    for m in set(month.tolist()):
        out[:, month == m] -= np.median(totals[:, month == m], axis=1, keepdims=True)
    return out


def cut_into_runs(values: np.ndarray, least: int = LEAST_MONTHS) -> list[list[int]]:
    """Where the runs of each series (row) begin.

    The distances from the runs' medians and the penalties add up to the least
    possible sum; of equal sums the one with fewest runs counts, then the one
    with the earliest breaks.  Sums are exact: values are multiples of a half.
    """
    n, months = values.shape
    change = np.median(np.abs(np.diff(values)), axis=1) if months > 1 else np.zeros(n)
    penalty = np.maximum(LEAST_PENALTY, PENALTY_CHANGES * change)
    distance = np.full((n, months, months + 1), np.inf)  # by first month and month after the last
    for size in range(min(least, months), months + 1):
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(values, size, axis=1), axis=2)
        apart = ordered[:, :, size - size // 2 :].sum(axis=2) - ordered[:, :, : size // 2].sum(axis=2)
        start = np.arange(months - size + 1)
        distance[:, start, start + size] = apart
    # The best way to cut what is left from each month on, from the last to the first.
    cost = np.full((n, months + 1), np.inf)
    runs, following = np.zeros((n, months + 1), np.int64), np.full((n, months + 1), months)
    cost[:, months] = -penalty  # the first run is free
    row = np.arange(n)
    for start in range(months - min(least, months), -1, -1):
        ways = distance[:, start] + penalty[:, None] + cost
        ties = np.where(ways == ways.min(axis=1, keepdims=True), runs, months + 1)
        end = ties.argmin(axis=1)
        cost[:, start], runs[:, start], following[:, start] = ways[row, end], runs[row, end] + 1, end
    found = []
    for own in following.tolist():
        starts = [0]
        while own[starts[-1]] < months:
            starts.append(own[starts[-1]])
        found.append(starts)
    return found


def _run_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), SERIES_AT_ONCE):
            part = batch.iloc[at : at + SERIES_AT_ONCE]
            first = int(part["first_month"].iloc[0])
            values = without_season(np.stack(part["totals"]).astype(float), first)
            starts = cut_into_runs(values)
            ends = [[*s[1:], values.shape[1]] for s in starts]
            out = part[list(SERIES)].copy()
            out["month"] = [[first + s for s in own] for own in starts]
            out["months"] = [[e - s for s, e in zip(*own)] for own in zip(starts, ends)]
            out["level"] = [[float(np.median(v[s:e])) for s, e in zip(*own)] for v, *own in zip(values, starts, ends)]
            yield out


def trend_breaks(facts: DataFrame) -> DataFrame:
    """The runs of months in which a borough's incidents in a category kept one level.

    One row per run with its first month, its length ``meses`` and its level
    ``nivel`` apart from the season; every run after a series' first one is a
    lasting shift.  A series of under two years is one run.
    """
    series = monthly_series(facts, *SERIES)
    dealt = series.repartition(facts.sparkSession.sparkContext.defaultParallelism, *SERIES)
    schema = "bairro string, categoria_principal string, month array<bigint>, months array<bigint>, level array<double>"
    run = F.explode(F.arrays_zip("month", "months", "level")).alias("run")
    runs = dealt.mapInPandas(_run_batches, schema).select(*SERIES, run).select(*SERIES, "run.*")
    return with_calendar(runs).select(*SERIES, "ano", "mes", F.col("months").alias("meses"), F.col("level").alias("nivel"))
