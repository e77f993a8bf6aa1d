"""Stored models, merged names, quarantined rows and repairs, over made-up rows with results stated by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_analytics import jobs
from incident_analytics.operators import conformed, coverage, repairs
from incident_analytics.plans import quarantine, relational_model
from incident_analytics.schema import EXTRACT_SCHEMA, INCIDENTS_SCHEMA, LABELS_SCHEMA
from incident_analytics.sources import tables

LABELS = [
    (1, "categoria_principal", "Drugs", "Drogas"),
    (2, "categoria_principal", "Drug", "Drogas"),
    (3, "subcategoria", "Pills", "Comprimidos"),
]


@pytest.fixture()
def base(spark):
    return lambda *rows: spark.createDataFrame(rows, INCIDENTS_SCHEMA)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, LABELS_SCHEMA)


def in_order(stated):
    return sorted(stated, key=str)


def rows(df):
    return in_order(tuple(r) for r in df.collect())


def test_relational_model(spark, base, labels, tmp_path):
    incidents = base(
        ("Q1", "North", "Drugs", "Pills", 2, 2010, 1),
        ("Q1", "North", "Drug", "Pills", 3, 2010, 1),  # the same translation: one cell, one area
        ("Q2", None, None, None, 4, 2010, 2),
        (None, "North", None, "Other", 1, 2011, 1),
        ("Q3", "South", "Drugs", "Pills", 0, 2012, 1),
    )
    out = str(tmp_path / "model")
    for _ in range(2):  # a rerun replaces all tables
        model = relational_model.relational_model_export(spark, incidents, labels, out)
    assert rows(model["calendar"]) == [(1, 2010, 1), (2, 2010, 2), (3, 2011, 1)]
    assert rows(model["boroughs"]) == [(1, None), (2, "North")]
    assert rows(model["offences"]) == [(1, None, None), (2, None, "Other"), (3, "Drogas", "Comprimidos")]
    assert rows(model["facts"]) == [(1, 2, 3, 5, 1), (2, 1, 1, 4, 1), (3, 2, 2, 1, 0)]
    assert (1, 2, 3, 2010, 1, "North", "Drogas", "Comprimidos", 5, 1) in rows(relational_model.with_names(model))


def test_missing_and_repeated_keys_fail(spark, base, labels, tmp_path):
    incidents = base(("Q1", "North", "Drugs", "Pills", 2, 2010, 1), ("Q1", "South", "Drugs", "Pills", 2, 2010, 1))
    model = relational_model.relational_model_export(spark, incidents, labels, str(tmp_path / "model"))
    relational_model.check_keys(model["facts"], model)
    for boroughs in (model["boroughs"].union(model["boroughs"].limit(1)), model["boroughs"].filter("bairro = 'North'")):
        with pytest.raises(ValueError, match="boroughs"):
            relational_model.check_keys(model["facts"], model | {"boroughs": boroughs})


def test_one_spelling_per_name(base):
    incidents = base(
        ("Q1", "St Al's", "Drugs", "Pills", 2, 2010, 1),
        ("q1 ", " ST ALS", "drugs", "Pills", 3, 2010, 1),
        ("Q2", "St Al’s", "Drugs ", None, 4, 2010, 1),
        ("Q2", "St Al’s", "Drugs", None, 0, 2010, 1),
        (None, None, "Drugs", None, 1, 2010, 1),
        (None, "b", "Drugs", None, 1, 2010, 1),
        (None, "B", "Drugs", None, 1, 2010, 1),
    )
    names = conformed.spellings(incidents)
    assert rows(conformed.merged_spellings(names)) == in_order(
        [
            ("borough", " ST ALS", "St Al’s", 1),
            ("borough", "St Al's", "St Al’s", 1),
            ("borough", "b", "B", 1),
            ("major_category", "Drugs ", "Drugs", 1),
            ("major_category", "drugs", "Drugs", 1),
        ]
    )
    assert rows(conformed.conformed_monthly_table(incidents, names)) == in_order(
        [
            (2010, 1, "B", "Drugs", None, 2, 0),
            (2010, 1, "St Al’s", "Drugs", "Pills", 5, 1),
            (2010, 1, "St Al’s", "Drugs", None, 4, 1),
            (2010, 1, None, "Drugs", None, 1, 0),
        ]
    )


def test_conformed_table_keeps_every_incident(spark, tables_dir, tmp_path):
    monthly = jobs.conformed_monthly_table(spark, tables_dir, str(tmp_path / "out"))
    assert monthly.agg(F.sum("total_crimes")).first()[0] == jobs.kpi_total(spark, tables_dir).first()[0]
    assert monthly.count() <= jobs.monthly_rollup(spark, tables_dir).count()
    assert spark.read.parquet(str(tmp_path / "out" / "merged_spellings")).count() > 0


def test_faulty_rows_are_set_aside(spark, base, labels, tmp_path):
    good = ("2010.0", " 1 ", " North", "Drugs", "Pills", "1e3", "2", None)
    landed = [
        good,
        good,
        ("2010", "13", "North", "x", None, "1,024", "", "note"),
        ("2010.5", "0", "north", None, None, "abc", None, None),
        ("99999999999999999999", "12", None, "x", "y", "3", "1", None),
        (None,) * 8,
    ]
    extract = spark.createDataFrame(landed, EXTRACT_SCHEMA)
    for _ in range(2):
        run = quarantine.extract_quarantine_run(spark, extract, base(("Q1", "North ", "", "", 1, 2010, 1)), labels, str(tmp_path / "out"))
    assert rows(run.ready) == [(2010, 1, " North", "Drogas", "Comprimidos", 1000, 2)]
    assert rows(run.set_aside) == in_order(
        [
            (*landed[2], ["Mes", "Qtd_Regioes_LSOA", "Total_Crimes"]),
            (*landed[3], ["Ano", "Bairro", "Mes", "Qtd_Regioes_LSOA", "Total_Crimes"]),
            (*landed[4], ["Ano", "Bairro"]),
        ]
    )
    assert rows(run.audit) == [(6, 1, 3)]


@pytest.mark.parametrize("names, sent", [(2, True), (20_000, False)])
def test_borough_names_are_sent_to_the_rows_while_they_are_few(spark, labels, tmp_path, monkeypatch, names, sent):
    plans, checked = [], quarantine.checked_rows

    def watched(*args):
        plans.append(checked(*args)._jdf.queryExecution().executedPlan().toString())
        return checked(*args)

    monkeypatch.setattr(quarantine, "checked_rows", watched)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    incidents = spark.range(20_000).select(F.concat(F.lit("B"), F.col("id") % names).alias("borough"))
    extract = spark.createDataFrame([("2010", "1", b, "x", "y", "1", "1", None) for b in (" B1 ", "b1", None)], EXTRACT_SCHEMA)
    spark.conf.set(setting, 20_000)
    try:
        run = quarantine.extract_quarantine_run(spark, extract, incidents, labels, str(tmp_path / "out"))
    finally:
        spark.conf.set(setting, before)
    assert ("BuildRight" in plans[0]) == sent
    assert rows(run.audit) == [(3, 1, 2)]


def test_accepted_rows_are_not_compared_again(spark, base, labels, tmp_path, monkeypatch):
    plans, export = [], quarantine.export_ready

    def watched(table, path):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        export(table, path)

    monkeypatch.setattr(quarantine, "export_ready", watched)
    # Equal rows are one; rows equal only once their numbers are read stay apart.
    landed = [(year, "1", "North", "Drugs", None, "1", "1", None) for year in ("2010", "2010", "2010.0")]
    extract = spark.createDataFrame([*landed, (None,) * 8], EXTRACT_SCHEMA)
    run = quarantine.extract_quarantine_run(spark, extract, base(("Q1", "North", "", "", 1, 2010, 1)), labels, str(tmp_path / "out"))
    assert "Aggregate" not in plans[0]
    assert rows(run.ready) == [(2010, 1, "North", "Drogas", 1, 1)] * 2
    assert rows(run.audit) == [(4, 2, 0)]


@pytest.mark.parametrize("folder", ["tables_dir", "odd"])
def test_accepted_and_set_aside_rows_add_up(spark, tables_dir, tmp_path, folder):
    path = tables_dir if folder == "tables_dir" else tables_dir.replace("sf0.01", "odd")
    run = quarantine.extract_quarantine_run(
        spark, tables.read_extract(spark, path), tables.read_incidents(spark, path), tables.read_labels(spark, path), str(tmp_path / "out")
    )
    left = jobs.duplicate_report(spark, path).first()["rows_after"]
    assert run.ready.count() + run.set_aside.count() == left and run.ready.count() and run.set_aside.count()


def test_area_of_most_rows_gives_the_borough(base):
    known = [("Q1", "B", n) for n in (0, -1)] + [(" q1", "A", None), ("Q1 ", "A", 4), ("Q2", None, 5), (None, None, 6), (None, "C", 7), ("q1", None, 8), ("q1", None, 8)]
    df = base(*[(code, borough, "x", None, n, 2010, 1) for code, borough, n in known])
    got = repairs.restore_missing_boroughs(df)
    assert rows(got) == in_order([(c, "A" if (c, b) == ("q1", None) else b, "x", None, n, 2010, 1) for c, b, n in known])
    assert rows(repairs.restore_missing_boroughs(got)) == rows(got)


def test_closest_listed_label(spark, base):
    dictionary = spark.createDataFrame(LABELS[:2], LABELS_SCHEMA)
    incidents = base(*[("Q1", "x", c, "Pill", 0, 2010, 1) for c in (" DRUGS", "Drugs", "Drugz", "Drog", None)])
    extract = spark.createDataFrame([("1", "1", "x", "Drog", None, "1", "1", None)], EXTRACT_SCHEMA)
    assert rows(repairs.label_suggestions(incidents, extract, dictionary)) == in_order(
        [
            ("categoria_principal", " DRUGS", 1, "Drugs", "Drogas", 0),
            ("categoria_principal", "Drog", 2, "Drug", "Drogas", 1),
            ("categoria_principal", "Drugz", 1, "Drugs", "Drogas", 1),
            ("subcategoria", "Pill", 5, None, None, None),
        ]
    )


def test_coverage_counts_an_area_of_several_months_once(spark, base, monkeypatch):
    months = [("Q1", "A", 1), ("Q1", "A", 1), ("Q2", "A", 12), (None, "A", 12), ("Q1", None, 13)]
    incidents = base(*[(code, borough, "x", "y", 2, 2010 + (m - 1) // 12, (m - 1) % 12 + 1) for code, borough, m in months])
    read = lambda df: rows(coverage.rolling_area_coverage(coverage.monthly_area_sketches(jobs.rollup.incident_facts(df))))
    assert read(incidents) == [("A", "x", 2010, 12, 8, 2), ("A", "x", 2011, 1, 4, 1), (None, "x", 2011, 1, 2, 1)]
    assert read(incidents.filter("year = 2010 and month < 12")) == [] and read(incidents.limit(0)) == []


def test_estimates_are_close_and_do_not_depend_on_the_order(spark):
    areas = spark.range(60_000).select(
        F.lit("A").alias("bairro"), F.lit("x").alias("categoria_principal"), F.lit(2010).alias("ano"), F.expr("id % 12 + 1").alias("mes"),
        F.lit(1).alias("total_crimes"), F.concat(F.lit("Q"), F.expr("id % 9000")).alias("lsoa_code"),
    )
    one_month = areas.withColumn("mes", F.lit(12)).unionByName(areas.limit(1).withColumn("mes", F.lit(1)))
    for df in (areas, one_month):
        found = set()
        for seed in range(3):
            shuffled = df.union(df.limit(500)).orderBy(F.rand(seed)).coalesce(1 + seed)
            found |= {r["lsoas_estimate"] for r in coverage.rolling_area_coverage(coverage.monthly_area_sketches(shuffled)).collect()}
        assert len(found) == 1 and abs(found.pop() - 9000) < 500


def test_coverage_against_exact_counts(spark, tables_dir):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.rolling_area_coverage(spark, tables_dir).collect()}
    facts = jobs._facts(spark, tables_dir).filter("ano = 2012").groupBy("bairro", "categoria_principal")
    exact = facts.agg(F.sum("total_crimes"), F.count_distinct("lsoa_code")).collect()
    assert exact and all(got[(b, c, 2012, 12)] == (total, n) for b, c, total, n in exact if n < 100)
