"""Profiles of the landed extract and the cleaned layer: shapes, repeats, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import label_dictionaries, translate_column
from ..functions.names import normalize_columns
from ..schema import CATEGORY_KIND, SUBCATEGORY_KIND
from .cleaning import all_missing, nan_as_null


def _row_groups(df: DataFrame) -> DataFrame:
    """Non-empty rows grouped by every column (NULL equal to NULL), with counts.

    Repeats collapse map-side before the shuffle, however hot one row is.
    """
    clean = nan_as_null(df)
    return clean.filter(~all_missing(clean)).groupBy(*clean.columns).agg(F.count("*").alias("__n"))


def duplicate_report(extract: DataFrame) -> DataFrame:
    """Rows before and after duplicate removal, counted after dropping empty rows."""
    groups = _row_groups(extract)
    before = F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint")
    return groups.agg(
        before.alias("rows_before"),
        F.count("*").alias("rows_after"),
        (before - F.count("*")).alias("duplicates_removed"),
    )


def _empty_column_names(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of per-column counts and keep the zero ones."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("n")) for i, c in enumerate(df.columns)]
    )
    return (
        counts.select(F.explode(entries).alias("e"))
        .filter(F.col("e.n") == 0)
        .select(F.col("e.column_name").alias("column_name"))
    )


def empty_column_report(extract: DataFrame) -> DataFrame:
    """One row per column the cleaning removes as empty, normalised names, sorted.

    Counted after dropping empty rows; with no rows left every column is listed.
    """
    named = nan_as_null(normalize_columns(extract))
    kept = named.filter(~all_missing(named))
    counts = kept.agg(*[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(named.columns)])
    return _empty_column_names(named, counts).orderBy("column_name")


def cleaning_audit(extract: DataFrame) -> DataFrame:
    """One audit row: rows landed, after the empty-row drop and after dedup, columns removed.

    A single scan: rows are grouped by all columns (the dedup), and every
    figure is read from those groups in one global aggregate.
    """
    named = nan_as_null(normalize_columns(extract))
    columns = named.columns
    groups = named.groupBy(*columns).agg(F.count("*").alias("__n"))
    empty = all_missing(named)
    removed = F.array_sort(
        F.filter(
            F.array(
                *[
                    F.when(F.count(F.when(~empty, F.col(c))) == 0, F.lit(c))
                    for c in columns
                ]
            ),
            lambda x: x.isNotNull(),
        )
    )
    audit = groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_landed"),
        F.coalesce(F.sum(F.when(~empty, F.col("__n"))), F.lit(0)).cast("bigint").alias("rows_after_empty_drop"),
        F.count_if(~empty).alias("rows_after_dedup"),
        removed.alias("removed_columns"),
    )
    return audit.select(
        "rows_landed",
        "rows_after_empty_drop",
        "rows_after_dedup",
        (F.col("rows_after_empty_drop") - F.col("rows_after_dedup")).alias("duplicates_removed"),
        F.lit(len(columns)).cast("bigint").alias("columns_before"),
        (F.lit(len(columns)) - F.size("removed_columns")).cast("bigint").alias("columns_after"),
        "removed_columns",
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, column_count)`` for each named table."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cleaned_label_values(extract: DataFrame, labels: DataFrame | None, column: str) -> DataFrame:
    """Distinct values of one label column as the cleaning leaves them.

    Equal to the distinct values of that column in the cleaned table:
    dropping repeated rows and typing the number columns cannot change which
    labels occur, so only the non-empty rows' distinct labels (a partial
    aggregate per task) are translated, and the whole-row deduplication
    shuffle is not needed.  NULL counts as one value.
    """
    named = nan_as_null(normalize_columns(extract))
    values = named.filter(~all_missing(named)).select(column).distinct()
    if labels is not None:
        kind = CATEGORY_KIND if column == "categoria_principal" else SUBCATEGORY_KIND
        values = translate_column(values, column, label_dictionaries(labels, [kind])[kind]).distinct()
    return values


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included as one row."""
    return df.select(column).distinct()


def value_sample(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct values of a column in binary order, NULL first."""
    return distinct_values(df, column).orderBy(F.col(column).asc_nulls_first()).limit(n)


def untranslated_labels(extract: DataFrame, labels: DataFrame) -> DataFrame:
    """Landed labels the dictionary does not translate, with the rows holding each.

    Labels are counted first (a partial aggregate per task), and only the few
    distinct labels meet the size-checked dictionary in a broadcast anti join.
    """
    named = normalize_columns(extract)
    dictionaries = label_dictionaries(labels, [CATEGORY_KIND, SUBCATEGORY_KIND])
    parts = []
    for kind, column in ((CATEGORY_KIND, "categoria_principal"), (SUBCATEGORY_KIND, "subcategoria")):
        if column not in named.columns:
            continue
        counted = (
            named.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("label"))
            .agg(F.count("*").alias("row_count"))
        )
        dictionary = dictionaries[kind]
        missing = counted.join(dictionary, counted["label"] == dictionary["source_label"], "left_anti")
        parts.append(missing.select(F.lit(kind).alias("label_kind"), "label", "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def name_key(col):
    """Spelling-insensitive key of a name: trimmed, lower-cased, apostrophes removed."""
    return F.lower(F.regexp_replace(F.trim(col), "['’]", ""))


def borough_name_variants(incidents: DataFrame) -> DataFrame:
    """Borough spellings that share a key with another spelling, with their row counts.

    ``CROWNMARKET``, `` Crownmarket`` and ``Crownmarket`` share the key
    ``crownmarket``; ``St Aldrics Vale`` shares one with ``St Aldric's Vale``.
    Spellings are counted first (a partial aggregate per task); the key is
    computed and compared only on those few counted rows, through a window
    over the key rather than a join that Spark would push below the count.
    """
    spellings = (
        incidents.filter(F.col("borough").isNotNull())
        .groupBy(F.col("borough").alias("bairro"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("name_key", name_key(F.col("bairro")))
    )
    per_key = F.count("*").over(Window.partitionBy("name_key"))
    return (
        spellings.withColumn("spellings", per_key)
        .filter(F.col("spellings") > 1)
        .select("name_key", "bairro", "row_count")
    )


def subcategory_category_conflicts(incidents: DataFrame) -> DataFrame:
    """Subcategories recorded under more than one category, with rows per pairing.

    Each subcategory belongs to one category; a second pairing points at a
    mislabelled row or a label variant.  NULL labels are left out.  Pairings
    are counted first; the check runs as a window over those few rows.
    """
    pairs = (
        incidents.filter(F.col("minor_category").isNotNull() & F.col("major_category").isNotNull())
        .groupBy(F.col("minor_category").alias("subcategoria"), F.col("major_category").alias("categoria_principal"))
        .agg(F.count("*").alias("row_count"))
    )
    per_subcategory = F.count("*").over(Window.partitionBy("subcategoria"))
    return (
        pairs.withColumn("categories", per_subcategory)
        .filter(F.col("categories") > 1)
        .select("subcategoria", "categoria_principal", "row_count")
    )
