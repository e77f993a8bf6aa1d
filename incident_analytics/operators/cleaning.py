"""The cleaning chain that turns a landed extract into the READY layer.

Order matters and is kept: names, empty rows, duplicate rows (compared as
landed text), empty columns, whole-number typing, then label translation.  Rows
that differ only as ``2016`` against ``2016.0`` therefore both survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import label_dictionaries, label_dictionary, translate_column
from ..functions.names import normalize_columns, normalize_name
from ..functions.numbers import coerce_whole_numbers
from ..schema import CATEGORY_KIND, INTEGER_COLUMNS, SUBCATEGORY_KIND

_FLOATING = (T.FloatType, T.DoubleType)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in floating-point columns, so NaN counts as missing."""
    if not any(isinstance(f.dataType, _FLOATING) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, _FLOATING)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def all_missing(df: DataFrame):
    """Column expression: every field of the row is NULL (or NaN)."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        checks.append(c.isNull() | F.isnan(c) if isinstance(f.dataType, _FLOATING) else c.isNull())
    cond = F.lit(True)
    for check in checks:
        cond = cond & check
    return cond


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every field is missing; an empty string is a value."""
    return df.filter(~all_missing(df))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of fully equal rows, NULL equal to NULL.

    Planned as a partial aggregate before the shuffle, so a group of repeats,
    however hot, collapses map-side before it moves.
    """
    return nan_as_null(df).dropDuplicates()


def column_value_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and non-missing values per column, from one profiling job."""
    clean = nan_as_null(df)
    counts = clean.agg(
        F.count("*").alias("rows"),
        *[F.count(F.col(c)).alias(str(i)) for i, c in enumerate(df.columns)],
    ).first()
    return int(counts["rows"]), {c: int(counts[str(i)]) for i, c in enumerate(df.columns)}


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no value; on zero rows, every column."""
    _, counts = column_value_counts(df)
    return [c for c, n in counts.items() if n == 0]


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the listed columns, keeping the others in order."""
    drop = set(names)
    return df.select(*[F.col(c) for c in df.columns if c not in drop])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose every value is missing; a zero-row input keeps its schema."""
    rows, counts = column_value_counts(df)
    if rows == 0:
        return df
    return drop_columns(df, [c for c, n in counts.items() if n == 0])


def coerce_integers(df: DataFrame, columns=INTEGER_COLUMNS, on_fraction: str = "error") -> DataFrame:
    """Make the listed columns nullable 64-bit integers; absent columns are skipped."""
    return coerce_whole_numbers(df, [c for c in columns if c in df.columns], on_fraction)


def translate_categories(df: DataFrame, labels: DataFrame, column: str = "categoria_principal") -> DataFrame:
    """Recode category labels to reporting labels on an exact match."""
    return translate_column(df, column, label_dictionary(labels, CATEGORY_KIND))


def translate_subcategories(df: DataFrame, labels: DataFrame, column: str = "subcategoria") -> DataFrame:
    """Recode subcategory labels to reporting labels on an exact match."""
    return translate_column(df, column, label_dictionary(labels, SUBCATEGORY_KIND))


@dataclass
class CleaningRun:
    """A cleaned table and what the cleaning did to get there.

    ``rows_before_dedup`` comes from the profiling job.  The rows left after
    deduplication are counted on the written layer (:meth:`record_output`),
    not through accumulators, which a re-run stage after a lost executor
    could count twice.
    """

    table: DataFrame
    rows_landed: int
    rows_before_dedup: int
    removed_columns: list[str]
    columns_before: int
    rows_after_dedup: int | None = None

    def record_output(self, written: DataFrame) -> None:
        """Count the rows of the written cleaned table."""
        self.rows_after_dedup = written.count()

    @property
    def duplicates_removed(self) -> int | None:
        if self.rows_after_dedup is None:
            return None
        return self.rows_before_dedup - self.rows_after_dedup


def clean_table_run(
    extract: DataFrame, labels: DataFrame | None, on_fraction: str = "error", distinct_rows: bool = False
) -> CleaningRun:
    """Clean ``extract`` and report the row and column changes.

    One profiling job counts the landed rows and the values in every column
    after the empty-row drop (deduplication cannot change which columns are
    empty, so this runs before the shuffle).  The rest is one lazy plan:
    filter -> deduplicate (one shuffle) -> type -> translate (broadcast joins
    with the size-checked dictionary).  ``distinct_rows`` says that no two rows
    of ``extract`` are equal, which spares the shuffle.
    """
    named = nan_as_null(normalize_columns(extract))
    columns = named.columns
    non_empty = ~all_missing(named)
    profile = named.agg(
        F.count("*").alias("rows_landed"),
        F.count_if(non_empty).alias("rows_kept"),
        *[F.count(F.when(non_empty, F.col(c))).alias(str(i)) for i, c in enumerate(columns)],
    ).first()
    rows_kept = int(profile["rows_kept"])
    removed = sorted(c for i, c in enumerate(columns) if profile[str(i)] == 0) if rows_kept else []
    table = named.filter(non_empty)
    table = table if distinct_rows else table.dropDuplicates()
    table = coerce_integers(drop_columns(table, removed), on_fraction=on_fraction)
    if labels is not None:
        dictionaries = label_dictionaries(labels, [CATEGORY_KIND, SUBCATEGORY_KIND])
        table = translate_column(table, "categoria_principal", dictionaries[CATEGORY_KIND])
        table = translate_column(table, "subcategoria", dictionaries[SUBCATEGORY_KIND])
    return CleaningRun(
        table=table,
        rows_landed=int(profile["rows_landed"]),
        rows_before_dedup=rows_kept,
        removed_columns=removed,
        columns_before=len(columns),
    )


def clean_table(extract: DataFrame, labels: DataFrame | None, on_fraction: str = "error") -> DataFrame:
    """The whole cleaning chain, returning the cleaned rows without writing them."""
    return clean_table_run(extract, labels, on_fraction).table


def removed_column_names(extract: DataFrame) -> list[str]:
    """Normalised names of the columns the cleaning drops for being empty."""
    return sorted(normalize_name(c) for c in empty_columns(drop_empty_rows(extract)))
