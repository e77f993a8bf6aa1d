"""Analyst SQL over the three tables registered as named views."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_extract, read_incidents, read_labels, sql_query


def register_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The base table, the landed extract and the dictionary, as views under their names."""
    return {
        "crime_by_lsoa": read_incidents(spark, tables_dir),
        "monthly_extract": read_extract(spark, tables_dir),
        "label_translations": read_labels(spark, tables_dir),
    }


def offence_spread_sql() -> str:
    """SQL telling how many areas each offence subcategory occurs in, and whether extracts have it.

    Takes the bound values ``:first_year`` and ``:last_year``.
    """
    folder = resources.files(__package__).joinpath("analyst_queries")
    return folder.joinpath("offence_spread.sql").read_text(encoding="utf-8")


def run_sql(spark: SparkSession, tables_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with bound ``args`` over the three tables."""
    return sql_query(spark, sql, args=args, views=register_views(spark, tables_dir))
