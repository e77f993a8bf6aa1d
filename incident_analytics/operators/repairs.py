"""Filling gaps of the tables from what they hold elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CATEGORY_KIND, SUBCATEGORY_KIND


def restore_missing_boroughs(incidents: DataFrame) -> DataFrame:
    """Every base row; one without a borough gets that of most rows of its area.

    Areas are compared without outer spaces and in upper case, boroughs exactly;
    ties go to the borough first in binary order.  The borough stays NULL where
    the code is missing or no row of the area has one.  Only the rows without a
    borough are joined; all others pass as they are read.
    """
    area = F.upper(F.trim("lsoa_code"))
    counted = (
        incidents.filter(F.col("borough").isNotNull() & F.col("lsoa_code").isNotNull())
        .groupBy(area.alias("area"), F.col("borough").alias("name"))
        .agg(F.count("*").alias("n"))
    )
    usual = counted.groupBy("area").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("usual"))
    lacking = F.col("borough").isNull() & F.col("lsoa_code").isNotNull()
    restored = incidents.filter(lacking).join(usual, area == F.col("area"), "left").withColumn("borough", F.col("usual"))
    return incidents.filter(~lacking).unionByName(restored.select(*incidents.columns))


def label_suggestions(incidents: DataFrame, extract: DataFrame, labels: DataFrame) -> DataFrame:
    """For every offence label that the dictionary misses, the listed one closest to it.

    One row per kind and label with the rows that hold it in both tables.  The
    distance is the number of characters to insert, delete or replace, outer
    spaces and case aside; ties go to the smallest ``label_id``.  Suggestion,
    translation and distance are NULL if nothing of the kind is listed.
    """

    def counted(df: DataFrame, category: str, subcategory: str) -> DataFrame:
        pairs = df.groupBy(category, subcategory).agg(F.count("*").alias("n"))
        both = ((CATEGORY_KIND, category), (SUBCATEGORY_KIND, subcategory))
        each = F.explode(F.array(*[F.struct(F.lit(kind).alias("label_kind"), F.col(c).alias("label")) for kind, c in both]))
        return pairs.select(each.alias("found"), "n").select("found.*", "n").filter("label is not null")

    found = counted(incidents, "major_category", "minor_category").union(counted(extract, "Categoria_Principal", "Subcategoria"))
    listed = labels.select("label_kind", F.col("source_label").alias("label"))
    unknown = found.groupBy("label_kind", "label").agg(F.sum("n").alias("row_count")).join(listed, ["label_kind", "label"], "left_anti")
    # One row per kind, so that labels are compared where they are.
    choices = labels.groupBy("label_kind").agg(F.collect_list(F.struct("label_id", "source_label", "target_label")).alias("choices"))
    plain = lambda text: F.lower(F.trim(text))
    near = F.transform(
        "choices",
        lambda c: F.struct(
            F.levenshtein(plain(F.col("label")), plain(c["source_label"])).cast("bigint").alias("distance"),
            c["label_id"].alias("label_id"),
            c["source_label"].alias("suggested_label"),
            c["target_label"].alias("target_label"),
        ),
    )
    return (
        unknown.join(choices, "label_kind", "left")
        .withColumn("best", F.array_min(near))
        .select("label_kind", "label", "row_count", "best.suggested_label", "best.target_label", "best.distance")
    )
