"""Column names, schemas and fixed parameters shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Base count table: one row per small area, offence subcategory and month.
INCIDENTS_TABLE = "crime_by_lsoa"
INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("lsoa_code", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("major_category", T.StringType()),
        T.StructField("minor_category", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
    ]
)

# Monthly table (and the RAW / READY layers): year x month x borough x category.
MONTHLY_KEYS = ("ano", "mes", "bairro", "categoria_principal", "subcategoria")
MONTHLY_MEASURES = ("total_crimes", "qtd_regioes_lsoa")
MONTHLY_COLUMNS = MONTHLY_KEYS + MONTHLY_MEASURES
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("mes", T.LongType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("categoria_principal", T.StringType()),
        T.StructField("subcategoria", T.StringType()),
        T.StructField("total_crimes", T.LongType()),
        T.StructField("qtd_regioes_lsoa", T.LongType()),
    ]
)

# How the base columns are named once they reach the monthly grain.
BASE_TO_MONTHLY = {
    "year": "ano",
    "month": "mes",
    "borough": "bairro",
    "major_category": "categoria_principal",
    "minor_category": "subcategoria",
}

# Landed extract: every column is text, headers as exported.
EXTRACT_TABLE = "monthly_extract"
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "Ano",
            "Mes",
            "Bairro",
            "Categoria_Principal",
            "Subcategoria",
            "Total_Crimes",
            "Qtd_Regioes_LSOA",
            "Observacao",
        )
    ]
)

# Label dictionary: English offence label -> Portuguese reporting label.
LABELS_TABLE = "label_translations"
LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("label_kind", T.StringType()),
        T.StructField("source_label", T.StringType()),
        T.StructField("target_label", T.StringType()),
    ]
)
CATEGORY_KIND = "categoria_principal"
SUBCATEGORY_KIND = "subcategoria"

# Columns of the cleaned layer that hold whole numbers.
INTEGER_COLUMNS = ("ano", "mes", "total_crimes", "qtd_regioes_lsoa")

# Report parameters used by the import run and the dashboard.
RANKING_YEAR = 2016
DEFAULT_LEADER = "Westminster"
VIOLENT_CATEGORIES = ("Violence Against the Person",)
VIOLENT_CATEGORIES_READY = ("Violencia_Pessoa",)
