"""The monthly data as a relational model: three tables of names and one of facts.

``calendar`` has a row per year and month, ``boroughs`` one per borough and
``offences`` one per category and subcategory; ``facts`` refers to them by key
and holds the measures only.  Keys number the sorted names, so a rerun over the
same data gives the same keys, and a NULL name has a key like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import label_dictionaries, translate_column
from ..operators.rollup import monthly_rollup
from ..schema import CATEGORY_KIND, MONTHLY_MEASURES, SUBCATEGORY_KIND
from ..sources.layers import read_monthly_table, store_monthly_table

# Table of names: its key, and the columns that the key stands for.
DIMENSIONS = {
    "calendar": ("id_periodo", ("ano", "mes")),
    "boroughs": ("id_bairro", ("bairro",)),
    "offences": ("id_ofensa", ("categoria_principal", "subcategoria")),
}


def translated_rollup(incidents: DataFrame, labels: DataFrame) -> DataFrame:
    """The monthly table under reporting labels.

    Labels are translated before rows are summed, so that an area recorded
    under two labels of one translation counts once.
    """
    dictionaries = label_dictionaries(labels, [CATEGORY_KIND, SUBCATEGORY_KIND])
    translated = translate_column(incidents, "major_category", dictionaries[CATEGORY_KIND])
    return monthly_rollup(translate_column(translated, "minor_category", dictionaries[SUBCATEGORY_KIND]))


def numbered(monthly: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct names with a key from 1 on; there are as few of them as of labels and months."""
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    return monthly.select(*columns).distinct().select(F.row_number().over(order).cast("bigint").alias(key), *columns)


def with_keys(monthly: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Monthly rows with the keys of all tables of names in place of the names."""
    out = monthly
    for name, (key, columns) in DIMENSIONS.items():
        other = dimensions[name].select(F.col(key), *[F.col(c).alias(f"__{c}") for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
        out = out.join(other, same, "left").drop(*[f"__{c}" for c in columns])
    return out.select(*[key for key, _ in DIMENSIONS.values()], *MONTHLY_MEASURES)


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless every fact key stands exactly once in its table."""
    for name, (key, _) in DIMENSIONS.items():
        listed = dimensions[name].groupBy(F.col(key).alias("listed")).agg(F.count("*").alias("n"))
        used = facts.select(key).distinct().join(listed, F.col(key) == F.col("listed"), "left")
        wrong = used.filter(F.coalesce(F.col("n"), F.lit(0)) != 1).limit(5).collect()
        if wrong:
            raise ValueError(f"{name}: keys missing or listed more than once: {[r[key] for r in wrong]}")


def read_model(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four stored tables by name."""
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in (*DIMENSIONS, "facts")}


def with_names(model: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with its keys and what they stand for."""
    out = model["facts"]
    for name, (key, _) in DIMENSIONS.items():
        out = out.join(model[name], key)
    names = [c for _, columns in DIMENSIONS.values() for c in columns]
    return out.select(*[key for key, _ in DIMENSIONS.values()], *names, *MONTHLY_MEASURES)


def relational_model_export(spark: SparkSession, incidents: DataFrame, labels: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Store the model under ``out_dir``, replacing an earlier one, and read it back.

    The rollup is computed once and stored as ``monthly``; all four tables come
    from it.  Fails if a fact key is missing from its table or stands there twice.
    """
    store_monthly_table(translated_rollup(incidents, labels), f"{out_dir}/monthly")
    monthly = read_monthly_table(spark, f"{out_dir}/monthly")
    stored = {}
    for name, (key, columns) in DIMENSIONS.items():
        numbered(monthly, key, columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored[name] = spark.read.parquet(f"{out_dir}/{name}")
    with_keys(monthly, stored).write.mode("overwrite").parquet(f"{out_dir}/facts")
    model = read_model(spark, out_dir)
    check_keys(model["facts"], model)
    return model
