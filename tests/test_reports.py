"""Reports and measures on small rows built here, and laws over the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_analytics import jobs
from incident_analytics.operators import measures, reports, rollup

BASE_DDL = (
    "lsoa_code string, borough string, major_category string, minor_category string, "
    "value bigint, year bigint, month bigint"
)


def _facts(spark, rows):
    return rollup.incident_facts(spark.createDataFrame(rows, BASE_DDL))


def test_positive_filter_drops_zero_negative_and_null(spark):
    rows = [("A1", "X", "c", "s", v, 2016, 1) for v in (1, 0, -1, None)]
    assert [r.value for r in rollup.positive_rows(spark.createDataFrame(rows, BASE_DDL)).collect()] == [1]


def test_top_k_cuts_ties_name_first(spark):
    # Made-up totals with a tie at place two.
    rows = [("A", "Beta", "c", "s", 5, 2016, 1), ("B", "Alpha", "c", "s", 5, 2016, 1),
            ("C", "Gamma", "c", "s", 9, 2016, 1), ("D", "Delta", "c", "s", 50, 2015, 1)]
    top = reports.top_boroughs(_facts(spark, rows), 2016, 2).collect()
    assert [(r.bairro, r.total_crimes) for r in top] == [("Gamma", 9), ("Alpha", 5)]


def test_leading_borough_default_only_without_rows(spark):
    rows = [("A", "Beta", "c", "s", 5, 2015, 1)]
    assert reports.leading_borough(_facts(spark, rows), 2016, "Westminster").collect()[0].bairro == "Westminster"


def test_null_leader_is_kept_and_its_series_is_empty(spark):
    rows = [("A", None, "c", "s", 9, 2016, 1), ("B", "Beta", "c", "s", 5, 2016, 1)]
    facts = _facts(spark, rows)
    assert reports.leading_borough(facts).collect()[0].bairro is None
    assert reports.leader_monthly_series(facts).collect() == []


def test_leader_series_covers_all_years_and_apostrophes(spark):
    rows = [("A", "King's Cross", "c", "s", 9, 2016, 2), ("A", "King's Cross", "c", "s", 4, 2009, 7),
            ("A", "King's Cross", "c", "s", 0, 2010, 1), ("B", "Kings Cross", "c", "s", 8, 2016, 2)]
    out = reports.leader_monthly_series(_facts(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(2009, 7, 4), (2016, 2, 9)]


def test_borough_series_matches_name_exactly(spark):
    rows = [("A", "St Aldric's Vale", "c", "s", 3, 2010, 1), ("B", "St Aldrics Vale", "c", "s", 7, 2010, 1)]
    out = reports.borough_monthly_series(_facts(spark, rows), "St Aldric's Vale").collect()
    assert [tuple(r) for r in out] == [(2010, 1, 3)]


def test_areas_count_zero_rows_and_skip_null_codes(spark):
    rows = [("A1", "X", "c", "s", 0, 2016, 1), ("A2", "X", "c", "s", 3, 2016, 1),
            ("A2", "X", "c", "s", 3, 2016, 1), (None, "Y", "c", "s", 3, 2016, 1)]
    out = reports.areas_per_borough(spark.createDataFrame(rows, BASE_DDL)).collect()
    assert [tuple(r) for r in out] == [("X", 2)]


def test_zero_denominators_give_null(spark):
    rows = [("A", "X", "Drugs", "s", 0, 2016, 1)]
    facts = rollup.incident_facts(spark.createDataFrame(rows, BASE_DDL))
    assert measures.kpi_violent_share(facts).collect()[0].violent_share_pct is None
    assert measures.kpi_period_change(facts).collect()[0].change_pct is None
    # Made-up READY rows whose first year sums to zero.
    ready = spark.createDataFrame([(2010, "X", "Drogas", 0), (2011, "X", "Drogas", 5)], "ano bigint, bairro string, categoria_principal string, total_crimes bigint")
    assert measures.kpi_period_change(ready).collect()[0].change_pct is None


def test_totals_agree_across_reports(spark, tables_dir):
    total = jobs.kpi_total(spark, tables_dir).collect()[0].total_crimes
    for job in (jobs.yearly_trend, jobs.borough_totals, jobs.monthly_trend, jobs.borough_category_breakdown,
                jobs.all_borough_monthly_series, jobs.borough_yearly_totals):
        assert job(spark, tables_dir).agg(F.sum("total_crimes")).collect()[0][0] == total
    matrix = jobs.seasonality_matrix(spark, tables_dir)
    cells = matrix.select(sum(F.coalesce(F.col(f"m{m:02d}"), F.lit(0)) for m in range(1, 13)).alias("t"))
    assert cells.agg(F.sum("t")).collect()[0][0] == total
    rollup_total = jobs.monthly_rollup(spark, tables_dir).agg(F.sum("total_crimes")).collect()[0][0]
    assert rollup_total == total


def test_cards_equal_single_cards(spark, tables_dir):
    cards = jobs.dashboard_kpi_cards(spark, tables_dir).collect()[0]
    assert cards.total_crimes == jobs.kpi_total(spark, tables_dir).collect()[0].total_crimes
    assert cards.change_pct == pytest.approx(jobs.kpi_period_change(spark, tables_dir).collect()[0].change_pct)
    assert cards.violent_share_pct == pytest.approx(jobs.kpi_violent_share(spark, tables_dir).collect()[0].violent_share_pct)
    critical = jobs.kpi_critical_borough(spark, tables_dir).collect()[0]
    assert (cards.critical_bairro, cards.critical_total) == (critical.bairro, critical.total_crimes)


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from incident_analytics.sources.tables import read_incidents

    base = read_incidents(spark, tables_dir)
    one = rollup.monthly_rollup(base).collect()
    many = rollup.monthly_rollup(base.repartition(13, "lsoa_code")).collect()
    assert sorted(one, key=str) == sorted(many, key=str)


def test_per_year_top_matches_single_year(spark, tables_dir):
    per_year = jobs.top_boroughs_per_year(spark, tables_dir).filter("ano = 2016").orderBy("posicao").collect()
    single = jobs.top_boroughs_2016(spark, tables_dir).collect()
    assert [(r.bairro, r.total_crimes) for r in per_year] == [(r.bairro, r.total_crimes) for r in single]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, folder):
    from conftest import data_root

    path = str(data_root() / folder)
    exact = {r.bairro: r.total_lsoas_unicos for r in jobs.areas_per_borough(spark, path).collect()}
    approx = {r.bairro: r.lsoas_estimate for r in jobs.approx_areas_per_borough(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 100 else 0.1 * n)
    scope = jobs.dataset_scope(spark, path).collect()[0]
    est = jobs.approx_dataset_scope(spark, path).collect()[0]
    assert (est.first_year, est.last_year) == (scope.first_year, scope.last_year)
    for exact_n, est_n in ((scope.boroughs, est.boroughs_estimate), (scope.lsoas, est.lsoas_estimate)):
        assert abs(est_n - exact_n) <= (2 if exact_n < 100 else 0.05 * exact_n)


def test_quality_report_shuffles_no_labels(spark):
    rows = [
        ("E1", None, "a", "b", 1, 2016, 1), (None, "E1", "a", "b", 1, 2016, 1), ("E1", None, "a", "b", 1, 2016, 1),
        ("E1", "x", "ab", "", 0, 2016, 1), ("E1", "x", "a", "b", -3, 2016, 2), ("E1", "x", "a", "b", None, 2016, 2),
        ("E1", "x", None, "b", 2016, 2, 2016), ("E1", "x", None, "b", 2016, 2016, 2),
    ]
    report = rollup.base_quality_report(spark.createDataFrame(rows, BASE_DDL))
    assert tuple(report.first()) == (8, 5, 1, 1, 1, 1, 2, 2, 1)
    plan = report._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any(name in line for line in shuffled for name in ("borough", "category", "lsoa"))
