"""Forecasts of monthly incidents per borough and offence category.

Every series has a level and a season.  The season, one factor per month of
the year, leans on that of the category in all boroughs, and that one on the
whole city's, the more so the fewer incidents a series has.  The level is the
incidents of past months over their factors, where older months count less; how
much less is chosen per series by how well each month was foretold from those
before it.  Rare offences and series with gaps need no rule of their own: a
month without incidents is a count like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .series import monthly_series, with_calendar

SERIES = ("bairro", "categoria_principal")
HORIZON = 12
# Incidents that the wider season weighs as much as, and an even year in the city's own.
SEASON_WEIGHT = 1_000
EVEN_WEIGHT = 24
# What a month counts for once the next one has come.
MEMORIES = (0.6, 0.7, 0.8, 0.85, 0.9, 0.94, 0.97, 0.99, 1.0)
# Standard deviations to each side that hold 80 % of a normal distribution.
RANGE_WIDTH = 1.2816


def season_factors(totals: np.ndarray, first_month: int, wider: np.ndarray | float, weight: float) -> np.ndarray:
    """Factor of each month of the year per series (rows), drawn towards ``wider``."""
    month = (first_month + np.arange(totals.shape[1])) % 12
    seen = totals @ (month[:, None] == np.arange(12))
    even = totals.mean(axis=1, keepdims=True) * np.bincount(month, minlength=12)
    return (seen + weight * wider) / (even + weight)


def foretold(totals: np.ndarray, factors: np.ndarray, first_month: int, horizon: int = HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """Expected incidents of the next months, and their standard deviation."""
    n, months = totals.shape
    factor = factors[:, (first_month + np.arange(months + horizon)) % 12]
    best = np.full(n, np.inf)
    level, weight, memory, spread = np.zeros(n), np.zeros(n), np.ones(n), np.ones(n)
    for keep in MEMORIES:
        # Start as if one incident had been seen, at the series' mean.
        seen, exposed = np.ones(n), 1 / np.maximum(totals.mean(axis=1), 1e-9)
        loss, squares = np.zeros(n), np.zeros(n)
        for t in range(months):
            expected = np.maximum(seen / exposed * factor[:, t], 1e-9)
            if t >= min(12, months // 2):
                loss += expected - totals[:, t] * np.log(expected)
                squares += (totals[:, t] - expected) ** 2 / (expected + expected**2 / seen)
            seen, exposed = keep * seen + totals[:, t], keep * exposed + factor[:, t]
        better = loss <= best
        best = np.where(better, loss, best)
        judged = months - min(12, months // 2)
        for kept, new in ((level, seen / exposed), (weight, seen), (memory, keep), (spread, np.maximum(1, squares / judged))):
            kept[better] = np.broadcast_to(new, n)[better]
    expected = level[:, None] * factor[:, months:]
    # What is known of the level fades with every month ahead.
    known = weight[:, None] * memory[:, None] ** np.arange(1, horizon + 1)
    return expected, np.sqrt(spread[:, None] * (expected + expected**2 / np.maximum(known, 1e-9)))


def _forecast_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        series, category, city = (np.stack(batch[c]).astype(float) for c in ("totals", "category_totals", "city_totals"))
        first = int(batch["first_month"].iloc[0])
        factors = season_factors(city, first, 1.0, EVEN_WEIGHT)
        for totals in (category, series):
            factors = season_factors(totals, first, factors, SEASON_WEIGHT)
        expected, deviation = foretold(series, factors, first)
        out = batch[list(SERIES)].copy()
        out["month"] = [list(range(first + series.shape[1], first + series.shape[1] + HORIZON))] * len(batch)
        out["expected"], out["deviation"] = list(expected), list(deviation)
        yield out


def _with_wider(series: DataFrame) -> DataFrame:
    """Each series next to its category's and the city's totals."""

    def added(df: DataFrame, *keys: str) -> DataFrame:
        by_month = df.select(*keys, F.posexplode("totals").alias("at", "total")).groupBy(*keys, "at").agg(F.sum("total").alias("total"))
        ordered = F.array_sort(F.collect_list(F.struct("at", "total")))
        return by_month.groupBy(*keys).agg(F.transform(ordered, lambda x: x["total"]).alias("totals"))

    category = added(series, "categoria_principal").select(F.col("categoria_principal").alias("category"), F.col("totals").alias("category_totals"))
    joined = series.join(category, F.col("categoria_principal").eqNullSafe(F.col("category"))).drop("category")
    return joined.withColumn("city_totals", added(series).scalar())


def _forecast(series: DataFrame) -> DataFrame:
    """One row per series and month ahead: ``month``, ``expected`` and ``deviation``."""
    schema = "bairro string, categoria_principal string, month array<bigint>, expected array<double>, deviation array<double>"
    made = _with_wider(series).mapInPandas(_forecast_batches, schema)
    ahead = F.explode(F.arrays_zip("month", "expected", "deviation"))
    return made.select(*SERIES, ahead.alias("ahead")).select(*SERIES, "ahead.*")


def incident_forecast(facts: DataFrame) -> DataFrame:
    """Incidents to expect in each of the twelve months after the last one in ``facts``.

    One row per borough, category and month: ``expected_crimes``, and the range
    ``low_crimes`` to ``high_crimes`` that holds the count in about four cases of
    five.  NULL names are series of their own; without facts there are no rows.
    """
    reach = RANGE_WIDTH * F.col("deviation")
    return with_calendar(_forecast(monthly_series(facts, *SERIES))).select(
        *SERIES,
        "ano",
        "mes",
        F.col("expected").alias("expected_crimes"),
        F.greatest(F.lit(0.0), F.col("expected") - reach).alias("low_crimes"),
        (F.col("expected") + reach).alias("high_crimes"),
    )


def forecast_check(facts: DataFrame) -> DataFrame:
    """How well the last twelve months would have been foretold a year before.

    Per borough and category: the incidents of these months, the forecast's
    monthly errors added up, those of repeating the year before, and the number
    of months within the stated range.  Needs two years of history; series that
    begin in the last year are judged too.
    """
    series = monthly_series(facts, *SERIES).filter(F.size("totals") >= 2 * HORIZON)
    past = series.withColumn("totals", F.slice("totals", F.lit(1), F.size("totals") - HORIZON))
    last = series.select(
        *[F.col(c).alias(f"own_{c}") for c in SERIES],
        F.posexplode(F.slice("totals", -HORIZON, HORIZON)).alias("at", "total"),
        F.slice("totals", -2 * HORIZON, HORIZON).alias("year_before"),
        (F.col("first_month") + F.size("totals") - HORIZON).alias("from_month"),
    ).withColumn("own_month", F.col("from_month") + F.col("at"))
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in SERIES]
    missed = F.abs(F.col("total") - F.col("expected"))
    return (
        _forecast(past)
        .join(last, [*same, F.col("month") == F.col("own_month")])
        .groupBy(*SERIES)
        .agg(
            F.sum("total").alias("total_crimes"),
            F.sum(missed).alias("forecast_error"),
            F.sum(F.abs(F.col("total") - F.get("year_before", F.col("at")))).cast("double").alias("repeat_error"),
            F.count_if(missed <= RANGE_WIDTH * F.col("deviation")).alias("months_in_range"),
        )
    )
