"""Translating offence labels with the label dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_dictionaries(labels: DataFrame, kinds: Sequence[str]) -> dict[str, DataFrame]:
    """``(source_label, target_label)`` pairs for each of several ``label_kind`` values.

    One small job checks every kind at once: a source label listed twice
    would duplicate rows in a lookup join, so it fails the job instead.
    """
    wanted = labels.filter(F.col("label_kind").isin(*kinds))
    stats = {
        row["label_kind"]: row
        for row in wanted.groupBy("label_kind")
        .agg(F.count("*").alias("n"), F.count_distinct("source_label").alias("distinct_sources"))
        .collect()
    }
    out = {}
    for kind in kinds:
        row = stats.get(kind)
        if row and row["n"] != row["distinct_sources"]:
            raise ValueError(f"label dictionary lists a {kind} source label more than once")
        out[kind] = labels.filter(F.col("label_kind") == F.lit(kind)).select("source_label", "target_label")
    return out


def label_dictionary(labels: DataFrame, kind: str) -> DataFrame:
    """``(source_label, target_label)`` pairs of one ``label_kind``, checked as above."""
    return label_dictionaries(labels, [kind])[kind]


def translate_column(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Replace ``column`` by its target label where it equals a source label.

    The match is exact (case, spaces and accents matter).  Unlisted values and
    NULL pass unchanged, every row is kept once and the column order stays.
    Absent columns are skipped.
    """
    if column not in df.columns:
        return df
    source, target = f"__source_{column}", f"__target_{column}"
    lookup = dictionary.select(
        F.col("source_label").alias(source), F.col("target_label").alias(target)
    )
    joined = df.join(lookup, df[column] == lookup[source], "left")
    return joined.select(
        *[
            F.when(F.col(source).isNotNull(), F.col(target)).otherwise(F.col(c)).alias(c)
            if c == column
            else F.col(c)
            for c in df.columns
        ]
    )
