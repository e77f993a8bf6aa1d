"""Forecasts and trend breaks of monthly series."""

from __future__ import annotations

from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_analytics import jobs
from incident_analytics.operators import forecast, trend
from incident_analytics.operators.series import monthly_series

FACTS = "bairro string, categoria_principal string, ano long, mes long, total_crimes long"


def facts(spark, series):
    """Made-up facts from ``{(borough, category): {month since January 2010: count}}``."""
    rows = [(b, c, 2010 + m // 12, m % 12 + 1, n) for (b, c), months in series.items() for m, n in months.items()]
    return spark.createDataFrame(rows, FACTS)


def test_series_have_no_gaps(spark):
    df = facts(spark, {("A", None): {1: 2, 3: 4}, (None, "x"): {0: 1}}).union(facts(spark, {("A", None): {3: 1}}))
    got = {(r[0], r[1]): (r[2], r[3]) for r in monthly_series(df, "bairro", "categoria_principal").collect()}
    assert got == {("A", None): (24120, [0, 2, 0, 5]), (None, "x"): (24120, [1, 0, 0, 0])}


def cheapest_runs(values, least):
    """Every way to cut a series, one by one."""
    n = len(values)
    change = median(abs(a - b) for a, b in zip(values, values[1:]))
    penalty = max(8, 8 * change)
    ways = []
    for k in range(n // least + 1):
        for cuts in combinations(range(1, n), k):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if k == 0 or min(map(len, runs)) >= least:
                ways.append((sum(abs(v - median(r)) for r in runs for v in r) + penalty * k, k, cuts))
    return [0, *min(ways)[2]]


@pytest.mark.parametrize("months,least", [(5, 12), (23, 12), (24, 12), (37, 12), (14, 3)])
def test_runs_are_the_cheapest(months, least):
    rng = np.random.default_rng(months)
    steps = np.repeat(rng.integers(0, 12, (40, -(-months // 4))), 4, axis=1)[:, :months]
    values = np.concatenate((steps * 3 + rng.integers(0, 5, (40, months)) / 2, rng.integers(0, 2, (20, months)) * 8.0))
    assert trend.cut_into_runs(values, least) == [cheapest_runs(v.tolist(), least) for v in values]


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    rng = np.random.default_rng(9)
    season = np.tile([9, 0, 0, 2, 4, 8, 12, 10, 5, 3, 0, 15], 8)
    flat = 40 + season + rng.integers(-3, 4, 96)
    shifted = flat + np.where(np.arange(96) >= 50, 25, 0)
    odd_month = flat.copy()
    odd_month[30] += 400
    made = {("shifted", "x"): shifted, ("flat", "x"): flat, ("odd month", None): odd_month}
    got = trend.trend_breaks(facts(spark, {k: dict(enumerate(v.tolist())) for k, v in made.items()})).collect()
    runs = {}
    for r in sorted(got, key=lambda r: (r.ano, r.mes)):
        runs.setdefault(r.bairro, []).append((r.ano, r.mes, r.meses))
    assert runs == {"shifted": [(2010, 1, 50), (2014, 3, 46)], "flat": [(2010, 1, 96)], "odd month": [(2010, 1, 96)]}
    levels = sorted(r.nivel for r in got if r.bairro == "shifted")
    assert 20 <= levels[1] - levels[0] <= 30


def test_forecast_follows_level_and_season(spark):
    season = [1, 1, 1, 1, 1, 1, 3, 3, 1, 1, 1, 1]
    steady = {m: 40 * season[m % 12] for m in range(60)}
    sparse = {59: 1}
    df = facts(spark, {("A", "x"): steady, (None, "x"): sparse, ("B", None): {0: 3}})
    got = {(r.bairro, r.categoria_principal, r.ano, r.mes): r for r in forecast.incident_forecast(df).collect()}
    assert len(got) == 36 and {k[2:] for k in got} == {(2015, m) for m in range(1, 13)}
    for m in range(1, 13):
        r = got[("A", "x", 2015, m)]
        assert abs(r.expected_crimes - 40 * season[m - 1]) < 8 and r.low_crimes < 40 * season[m - 1] < r.high_crimes
        assert 0 <= got[(None, "x", 2015, m)].expected_crimes < 1.5
    assert all(0 <= r.low_crimes <= r.expected_crimes <= r.high_crimes for r in got.values())


def test_forecast_of_a_short_history_and_of_none(spark):
    df = facts(spark, {("A", "x"): {3: 5, 5: 7}})
    got = forecast.incident_forecast(df).collect()
    assert len(got) == 12 and all(2 < r.expected_crimes < 8 for r in got)
    for job in (forecast.incident_forecast, trend.trend_breaks, forecast.forecast_check):
        assert job(df.limit(0)).collect() == []
    assert forecast.forecast_check(df).collect() == []


def test_forecast_beats_repeating_the_last_year(spark, tables_dir):
    judged = jobs.forecast_check(spark, tables_dir)
    total = judged.agg(F.count("*"), F.sum("forecast_error"), F.sum("repeat_error"), F.avg("months_in_range") / 12).first()
    assert total[0] == monthly_series(jobs._facts(spark, tables_dir), "bairro", "categoria_principal").count()
    assert total[1] < 0.95 * total[2] and total[3] > 0.75
