"""Job results over a few made-up rows, stated by hand."""

from __future__ import annotations

import pytest

from incident_analytics import jobs
from incident_analytics.schema import INCIDENTS_SCHEMA

# Area, borough, category, subcategory, value, year, month.
INCIDENTS = [
    ("Q1", "North", "Drugs", "Other Drugs", 4, 2010, 1),
    ("q1 ", "North", "Drugs", "Other Drugs", 4, 2010, 1),
    ("Q2", "North", "Drugs", "Other Drugs", 2, 2010, 1),
    ("Q3", "North", "Robbery", "Other Drugs", 0, 2010, 1),
    (None, "North", "Drugs", "Other Drugs", 5, 2010, 2),
    ("Q9", None, "Drugs", None, 10, 2010, 1),
    *[("Q7", "South", "Drugs", "Pills", n, year, 3) for year, n in ((2011, 1), (2012, 1), (2013, 1), (2014, 5))],
]
EXTRACT = [
    ("2010", "1", "North", "Drugs", "Pills", "3", "1", None),
    ("2010", "1", "North", "Drugs", "Pills", "3", "1", None),
    ("2010", "2", "North", "Other", "Odd", "x", "1", None),
    (None,) * 8,
]
LABELS = [(1, "categoria_principal", "Drugs", "Drogas"), (2, "subcategoria", "Pills", "Comprimidos")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    headers = "Ano Mes Bairro Categoria_Principal Subcategoria Total_Crimes Qtd_Regioes_LSOA Observacao".split()
    # Tables stored as folders of several parts.
    spark.createDataFrame(INCIDENTS, INCIDENTS_SCHEMA).repartition(3).write.parquet(f"{path}/crime_by_lsoa.parquet")
    spark.createDataFrame(EXTRACT, ", ".join(f"{h} string" for h in headers)).write.parquet(f"{path}/monthly_extract.parquet")
    labels = "label_id long, label_kind string, source_label string, target_label string"
    spark.createDataFrame(LABELS, labels).write.parquet(f"{path}/label_translations.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_borough_monthly_share(spark, folder):
    got = {(r.bairro, r.ano, r.mes): (r.total_crimes, r.city_total, r.share_pct) for r in jobs.borough_monthly_share(spark, folder).collect()}
    assert got[("North", 2010, 1)] == (10, 20, 50.0) and got[(None, 2010, 1)] == (10, 20, 50.0)
    assert got[("North", 2010, 2)] == (5, 5, 100.0) and len(got) == 7


def test_incident_surges(spark, folder):
    assert rows(jobs.incident_surges(spark, folder)) == [("South", "Drugs", 2014, 3, 5, 1.0, 4.0)]


def test_incident_concentration(spark, folder):
    got = rows(jobs.incident_concentration(spark, folder), "bairro", "ano", "total_lsoas", "total_crimes", "lsoas_half")
    assert got[:2] == [("North", 2010, 3, 10, 1), ("South", 2011, 1, 1, 1)] and got[-1] == (None, 2010, 1, 10, 1)


def test_offence_spread(spark, folder):
    assert [tuple(r) for r in jobs.sql_over_views(spark, folder).collect()] == [
        ("Other Drugs", None, 3, 4, 0),
        (None, None, 1, 10, 1),
        ("Pills", "Comprimidos", 1, 8, 1),
        ("Odd", None, 0, 0, 1),
    ]


def test_reports_on_labels_areas_and_months(spark, folder):
    assert rows(jobs.monthly_range(spark, folder))[0][:2] == (1, 20)
    assert rows(jobs.area_coverage_extremes(spark, folder))
    assert ("North", 2010, 1, 10) in [tuple(r) for r in jobs.borough_peak_month(spark, folder).collect()]


def test_streams_read_tables_stored_as_folders(spark, folder, tmp_path):
    for _ in range(2):  # the second run goes on from the first and finds nothing new
        monthly = jobs.streaming_monthly_rollup(spark, folder, str(tmp_path / "monthly"))
        assert rows(monthly) == rows(jobs.monthly_rollup(spark, folder))
        areas = jobs.streaming_areas_per_borough(spark, folder, str(tmp_path / "areas"))
        assert rows(areas) == rows(jobs.areas_per_borough(spark, folder))


def test_layers_are_replaced_on_rerun(spark, folder, tmp_path):
    for job in (jobs.export_raw_csv, jobs.ready_layer_cleaning, jobs.store_monthly_table, jobs.crime_etl_run):
        out = str(tmp_path / job.__name__)
        first = rows(job(spark, folder, out))
        assert rows(job(spark, folder, out)) == first and first
