"""Whole runs (ETL, import report, dashboard, analyst SQL) and the shape of key plans."""

from __future__ import annotations

import pytest

from incident_analytics import jobs
from incident_analytics.operators import reports, rollup
from incident_analytics.plans import analyst_sql, dashboard, import_report
from incident_analytics.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_import_report_sections(spark, small_tables_dir, tmp_path):
    run = import_report.import_report_run(spark, tables.read_incidents(spark, small_tables_dir), str(tmp_path / "imp"))
    rows = run.as_rows()
    sections = {r.section for r in rows.select("section").distinct().collect()}
    assert sections == {"raw_rows", "preview", "yearly_trend", "top_boroughs", "leader_series_tail", "boroughs",
                        "borough_count", "areas_per_borough", "area_coverage"}
    assert run.top_boroughs.collect() == jobs.top_boroughs_2016(spark, small_tables_dir).collect()
    assert run.preview.count() == 10


def test_analyst_sql_binds_values(spark, small_tables_dir):
    out = analyst_sql.run_sql(
        spark,
        small_tables_dir,
        "SELECT COUNT(*) AS n FROM crime_by_lsoa WHERE borough = :b",
        {"b": "St Aldric's Vale"},
    ).collect()[0].n
    assert out == jobs.rows_of_borough(spark, small_tables_dir).count()


def test_plans_stay_in_the_jvm_and_push_down(spark, tables_dir):
    for job in (jobs.monthly_rollup, jobs.clean_table, jobs.dashboard_kpi_cards, jobs.seasonality_matrix):
        plan = _plan(job(spark, tables_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = _plan(jobs.top_boroughs_2016(spark, tables_dir))
    assert "TakeOrderedAndProject" in top
    assert "PushedFilters: [IsNotNull(value), IsNotNull(year), GreaterThan(value,0), EqualTo(year,2016)]" in top
    series = _plan(jobs.leader_monthly_series(spark, tables_dir))
    assert "BroadcastHashJoin" in series or "BroadcastExchange" in series
    translated = _plan(jobs.translate_categories(spark, tables_dir))
    assert "BroadcastHashJoin" in translated


def test_projection_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(jobs.areas_per_borough(spark, tables_dir))
    assert "ReadSchema: struct<lsoa_code:string,borough:string>" in plan
    plan = _plan(reports.yearly_trend(rollup.incident_facts(tables.read_incidents(spark, tables_dir))))
    assert "ReadSchema: struct<value:bigint,year:bigint>" in plan


def test_per_group_top_k_is_cut_before_the_shuffle(spark, tables_dir):
    for job in (jobs.top_areas_per_borough, jobs.top_boroughs_per_year, jobs.seasonal_peaks):
        plan = _plan(job(spark, tables_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_headline_cards_scan_once(spark, tables_dir):
    assert _plan(jobs.dashboard_kpi_cards(spark, tables_dir)).count("FileScan parquet") == 1
