"""Cleaning a landed extract with its faulty rows set aside.

A row is faulty if one of its numbers cannot be read as a whole number, its month
is none, or its borough is unknown.  Such rows keep their text and are stored
with the names of the columns at fault; all others go through the cleaning
chain to the READY layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import coerce_whole_numbers
from ..operators.cleaning import clean_table_run, drop_duplicate_rows, drop_empty_rows
from ..schema import EXTRACT_SCHEMA
from ..sources.layers import export_ready, read_csv_layer
from .etl import ready_schema

NUMBERS = ("Ano", "Mes", "Total_Crimes", "Qtd_Regioes_LSOA")


def checked_rows(extract: DataFrame, incidents: DataFrame) -> DataFrame:
    """One copy of every row that is not empty, with ``invalid_columns``, sorted.

    Boroughs are known if ``incidents`` has them, outer spaces aside.
    """
    rows = drop_duplicate_rows(drop_empty_rows(extract))
    read = coerce_whole_numbers(rows.select("*", *[F.col(c).alias(f"__{c}") for c in NUMBERS]), [f"__{c}" for c in NUMBERS], "null")
    known = incidents.select(F.trim("borough").alias("__borough")).dropna().distinct()
    joined = read.join(known, F.trim("Bairro") == F.col("__borough"), "left")
    faults = {c: F.col(f"__{c}").isNull() for c in NUMBERS} | {"Bairro": F.col("__borough").isNull()}
    faults["Mes"] |= ~F.col("__Mes").between(1, 12)
    named = [F.when(faults[c], F.lit(c)) for c in sorted(faults)]
    return joined.select(*[f.name for f in EXTRACT_SCHEMA.fields], F.array_compact(F.array(*named)).alias("invalid_columns"))


@dataclass
class QuarantineRun:
    """The accepted rows as READY, the faulty ones as landed, and the row counts."""

    ready: DataFrame
    set_aside: DataFrame
    audit: DataFrame


def extract_quarantine_run(spark: SparkSession, extract: DataFrame, incidents: DataFrame, labels: DataFrame, out_dir: str) -> QuarantineRun:
    """Write ``ready/`` (CSV), ``quarantine/`` and ``audit/`` (Parquet), replacing earlier ones.

    The checked rows are stored once and dealt to both sides from there.  The
    audit has the rows landed, accepted and set aside; the last two add up to
    the rows left without empty ones and repeats.
    """
    checked_path, ready_path, aside_path, audit_path = (f"{out_dir}/{n}" for n in ("checked", "ready", "quarantine", "audit"))
    # Counted first: while the names are few, their size tells Spark to send them to the rows, which then stay in place.
    boroughs = incidents.select("borough").distinct().persist()
    try:
        boroughs.count()
        checked_rows(extract, boroughs).write.mode("overwrite").parquet(checked_path)
    finally:
        boroughs.unpersist()
    checked = spark.read.parquet(checked_path)
    faulty = F.size("invalid_columns") > 0
    checked.filter(faulty).write.mode("overwrite").parquet(aside_path)
    cleaning = clean_table_run(checked.filter(~faulty).drop("invalid_columns"), labels, distinct_rows=True)
    export_ready(cleaning.table, ready_path)
    landed = extract.agg(F.count("*").alias("rows_landed"))
    dealt = checked.agg(F.count_if(~faulty).alias("rows_accepted"), F.count_if(faulty).alias("rows_set_aside"))
    counts = {**landed.first().asDict(), **dealt.first().asDict()}
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts)).coalesce(1).write.mode("overwrite").parquet(audit_path)
    return QuarantineRun(
        ready=read_csv_layer(spark, ready_path, ready_schema(cleaning.table)),
        set_aside=spark.read.parquet(aside_path),
        audit=spark.read.parquet(audit_path),
    )
