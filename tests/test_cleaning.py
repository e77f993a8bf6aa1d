"""The cleaning chain and its parts, on small rows built here."""

from __future__ import annotations

import pytest

from incident_analytics.operators import cleaning, profiling

LABELS = [
    (1, "categoria_principal", "Drugs", "Drogas"),
    (2, "categoria_principal", "Violence Against the Person", "Violencia_Pessoa"),
    (3, "subcategoria", "Other Theft", "Outro_Furto"),
    (4, "subcategoria", "Theft/Taking of Pedal Cycle", "Furto_Bicicleta"),
]
LABELS_DDL = "label_id bigint, label_kind string, source_label string, target_label string"
EXTRACT_DDL = (
    "Ano string, Mes string, Bairro string, Categoria_Principal string, Subcategoria string, "
    "Total_Crimes string, Qtd_Regioes_LSOA string, Observacao string"
)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, LABELS_DDL)


def test_empty_rows_dropped_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), None), (None, "")], "x double, y string")
    assert cleaning.drop_empty_rows(df).collect() == [(None, "")]


def test_empty_columns_dropped_empty_string_is_a_value(spark):
    df = spark.createDataFrame([(None, float("nan"), "", 1), (None, None, "", 2)], "a string, b double, c string, d bigint")
    assert cleaning.drop_empty_columns(df).columns == ["c", "d"]


def test_zero_rows_keep_their_schema(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    assert cleaning.drop_empty_columns(df).columns == ["a", "b"]
    assert [r[0] for r in profiling.empty_column_report(df).collect()] == ["a", "b"]


def test_duplicate_report_counts_after_empty_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", "1"), ("a", "1"), ("b", None)], "x string, y string")
    assert profiling.duplicate_report(df).collect()[0].asDict() == {
        "rows_before": 3, "rows_after": 2, "duplicates_removed": 1,
    }


def test_translation_is_exact(spark, labels):
    df = spark.createDataFrame([("Drugs",), ("drugs",), ("Drugs ",), (None,), ("Violence Against the Person",)], "categoria_principal string")
    out = [r[0] for r in cleaning.translate_categories(df, labels).collect()]
    assert sorted(out, key=str) == sorted(["Drogas", "drugs", "Drugs ", None, "Violencia_Pessoa"], key=str)


def test_translation_keeps_rows_and_columns(spark, labels):
    # Made-up rows: repeated labels and a trailing-space variant.
    rows = [("Other Theft", 1), ("Other Theft", 1), ("Other Theft ", 2), (None, 3)]
    df = spark.createDataFrame(rows, "subcategoria string, n bigint")
    out = cleaning.translate_subcategories(df, labels)
    assert out.columns == ["subcategoria", "n"]
    assert sorted(out.collect(), key=str) == sorted(
        [("Outro_Furto", 1), ("Outro_Furto", 1), ("Other Theft ", 2), (None, 3)], key=str
    )


def test_duplicate_dictionary_entries_fail(spark):
    bad = spark.createDataFrame(LABELS + [(9, "categoria_principal", "Drugs", "Outra")], LABELS_DDL)
    df = spark.createDataFrame([("Drugs",)], "categoria_principal string")
    with pytest.raises(ValueError, match="more than once"):
        cleaning.translate_categories(df, bad)


def test_clean_order_keeps_rows_equal_only_after_typing(spark, labels):
    # Made-up landed rows: 2016 against 2016.0, a repeat, an empty row and junk.
    rows = [
        ("2016", "3", "Crownmarket", "Drugs", "Other Theft", "12", "4", None),
        ("2016.0", "3", "Crownmarket", "Drugs", "Other Theft", "12", "4", None),
        ("2016", "3", "Crownmarket", "Drugs", "Other Theft", "12", "4", None),
        (None, None, None, None, None, None, None, None),
        (" 2015 ", "03", "Old Guildgate", "DRUGS", None, "abc", "", None),
    ]
    run = cleaning.clean_table_run(spark.createDataFrame(rows, EXTRACT_DDL), labels)
    out = run.table.collect()
    assert run.table.columns == ["ano", "mes", "bairro", "categoria_principal", "subcategoria", "total_crimes", "qtd_regioes_lsoa"]
    assert sorted(out, key=str) == sorted(
        [
            (2016, 3, "Crownmarket", "Drogas", "Outro_Furto", 12, 4),
            (2016, 3, "Crownmarket", "Drogas", "Outro_Furto", 12, 4),
            (2015, 3, "Old Guildgate", "DRUGS", None, None, None),
        ],
        key=str,
    )
    assert run.removed_columns == ["observacao"]
    run.record_output(run.table)
    assert (run.rows_landed, run.rows_before_dedup, run.rows_after_dedup) == (5, 4, 3)
    assert run.duplicates_removed == 1


def test_clean_without_subcategory_column(spark, labels):
    df = spark.createDataFrame([("2016", "Drugs", "5")], "Ano string, Categoria_Principal string, Total_Crimes string")
    assert cleaning.clean_table(df, labels).collect() == [(2016, "Drogas", 5)]


def test_clean_fails_on_colliding_names(spark, labels):
    df = spark.createDataFrame([("1", "2")], "`a b` string, `a.b` string")
    with pytest.raises(ValueError):
        cleaning.clean_table(df, labels)


def test_cleaning_audit_on_made_up_rows(spark):
    # Made-up rows: one empty row, one repeat, an empty column.
    rows = [("1", None), ("1", None), (None, None), ("2", None)]
    audit = profiling.cleaning_audit(spark.createDataFrame(rows, "` A ` string, `Nota Livre` string")).collect()[0]
    assert audit.asDict() == {
        "rows_landed": 4, "rows_after_empty_drop": 3, "rows_after_dedup": 2, "duplicates_removed": 1,
        "columns_before": 2, "columns_after": 1, "removed_columns": ["nota_livre"],
    }
