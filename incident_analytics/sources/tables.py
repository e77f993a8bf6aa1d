"""Table sources: Parquet scans with declared schemas and SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import (
    EXTRACT_SCHEMA,
    EXTRACT_TABLE,
    INCIDENTS_SCHEMA,
    INCIDENTS_TABLE,
    LABELS_SCHEMA,
    LABELS_TABLE,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read every row and column of a table.

    ``source`` is a catalog table name when ``format`` is ``"table"``, else a
    path.  A declared ``schema`` skips inference and makes a type drift in the
    files fail the scan instead of silently changing the result.
    """
    if format == "table":
        return spark.table(source)
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base count table with its declared schema."""
    return scan_table(spark, table_path(tables_dir, INCIDENTS_TABLE), schema=INCIDENTS_SCHEMA)


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract: all text columns with the exported headers."""
    return scan_table(spark, table_path(tables_dir, EXTRACT_TABLE), schema=EXTRACT_SCHEMA)


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary."""
    return scan_table(spark, table_path(tables_dir, LABELS_TABLE), schema=LABELS_SCHEMA)


def sql_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views.

    Values are bound through ``args`` (``:name`` markers), never pasted into the
    text, so a borough such as ``St Aldric's Vale`` cannot break the query.
    """
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
