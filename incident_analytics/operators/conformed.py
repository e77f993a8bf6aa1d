"""One spelling for every name, so that reports show each borough and label once.

Two strings are the same name if they are equal without apostrophes and outer
spaces and in lower case.  A name is shown in the spelling that most rows have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import BASE_TO_MONTHLY, MONTHLY_COLUMNS

NAMES = ("borough", "major_category", "minor_category")
_APOSTROPHES = "'’"


def name_key(name: str) -> Column:
    """What all spellings of a name have in common."""
    return F.lower(F.trim(F.translate(name, _APOSTROPHES, "")))


def spellings(incidents: DataFrame) -> DataFrame:
    """``(column_name, spelling, shown_as, row_count, name_key)`` for every borough and label.

    All rows count, whatever their value.  Ties go to the spelling first in
    binary order.  Rows are counted by all names at once, so only one row per
    combination of names is moved.
    """
    counted = incidents.groupBy(*NAMES).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in NAMES]))
    own = (
        counted.select(each.alias("name"), "n")
        .select("name.*", "n")
        .filter("spelling is not null")
        .groupBy("column_name", "spelling")
        .agg(F.sum("n").alias("row_count"))
        .withColumn("name_key", name_key("spelling"))
    )
    shown = own.groupBy("column_name", "name_key").agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), F.col("spelling"))).alias("shown_as")
    )
    return own.join(shown, ["column_name", "name_key"]).select("column_name", "spelling", "shown_as", "row_count", "name_key")


def merged_spellings(names: DataFrame) -> DataFrame:
    """The spellings that another one stands for, with that one and their rows."""
    return names.filter("spelling != shown_as").select("column_name", "spelling", "shown_as", "row_count")


def conformed_monthly_table(incidents: DataFrame, names: DataFrame) -> DataFrame:
    """The monthly table by name instead of by spelling; ``names`` are the :func:`spellings`.

    Rows are summed by what the spellings have in common, areas counted the
    same way, and the few resulting cells then get the spelling to show.  A NULL
    name is a group of its own.
    """
    keys = {c: F.col(c) if c not in NAMES else name_key(c) for c in BASE_TO_MONTHLY}
    cells = (
        incidents.filter(F.col("value") > 0)
        .groupBy(*[key.alias(c) for c, key in keys.items()])
        .agg(F.sum("value").alias("total_crimes"), F.count_distinct(name_key("lsoa_code")).alias("qtd_regioes_lsoa"))
    )
    for column in NAMES:
        shown = names.filter(F.col("column_name") == column).select(F.col("name_key").alias(column), "shown_as").distinct()
        cells = cells.join(shown, column, "left").drop(column).withColumnRenamed("shown_as", column)
    return cells.withColumnsRenamed(BASE_TO_MONTHLY).select(*MONTHLY_COLUMNS)
