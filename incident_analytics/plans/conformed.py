"""The monthly table by name, stored with the list of spellings that were merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import conformed
from ..sources.layers import read_monthly_table, store_monthly_table


def conformed_run(spark: SparkSession, incidents: DataFrame, out_dir: str) -> DataFrame:
    """Write ``spellings/``, ``merged_spellings/`` and ``monthly/`` under ``out_dir``; returns the last.

    The spellings are counted once; choosing one of each name and mapping the
    others to it only reads that small table.
    """
    conformed.spellings(incidents).write.mode("overwrite").parquet(f"{out_dir}/spellings")
    names = spark.read.parquet(f"{out_dir}/spellings")
    conformed.merged_spellings(names).write.mode("overwrite").parquet(f"{out_dir}/merged_spellings")
    store_monthly_table(conformed.conformed_monthly_table(incidents, names), f"{out_dir}/monthly")
    return read_monthly_table(spark, f"{out_dir}/monthly")
