"""Column-name normalisation."""

from __future__ import annotations

import pytest

from incident_analytics.functions.names import normalize_columns, normalize_name, normalized_names


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" Total Crimes ", "total_crimes"),
        ("a--b__c", "a_b_c"),
        ("Mês", "mês"),
        ("TotalCrimes", "totalcrimes"),
        ("Qtd - Regioes (LSOA)", "qtd_regioes_lsoa"),
        ("__Subcategoria__", "subcategoria"),
        ("Total.Crimes", "total_crimes"),
        ("Categoria_Principal", "categoria_principal"),
    ],
)
def test_normalize_name(raw, expected):
    assert normalize_name(raw) == expected


def test_normalisation_is_idempotent():
    for raw in (" Ano ", "Qtd_Regioes_LSOA", "Mês", "a--b"):
        assert normalize_name(normalize_name(raw)) == normalize_name(raw)


def test_colliding_names_fail_naming_the_headers():
    with pytest.raises(ValueError, match="a b"):
        normalized_names(["a b", "a.b"])


def test_empty_name_fails():
    with pytest.raises(ValueError, match="%%"):
        normalized_names(["ok", "%%"])


def test_normalize_columns_keeps_rows(spark):
    df = spark.createDataFrame([("1", "x"), (None, "y")], "` Ano ` string, `MES` string")
    out = normalize_columns(df)
    assert out.columns == ["ano", "mes"]
    assert sorted(out.collect(), key=str) == sorted(df.collect(), key=str)
