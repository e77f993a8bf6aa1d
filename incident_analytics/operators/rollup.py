"""Base-table filters, the monthly rollup and its audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import BASE_TO_MONTHLY, INCIDENTS_SCHEMA, MONTHLY_KEYS


def project_columns(df: DataFrame, columns, aliases=None) -> DataFrame:
    """Select ``columns``, renamed by the ``aliases`` mapping where given."""
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in columns])


def base_projection(incidents: DataFrame) -> DataFrame:
    """Area code and borough of every base row, borough renamed to ``bairro``."""
    return project_columns(incidents, ["lsoa_code", "borough"], {"borough": "bairro"})


def positive_rows(incidents: DataFrame, value: str = "value") -> DataFrame:
    """Base rows that record at least one incident (zero, negative, NULL go)."""
    return incidents.filter(F.col(value) > 0)


def rows_of_year(df: DataFrame, year: int, column: str = "year") -> DataFrame:
    """Rows of one year (integer equality; pushed down to the Parquet scan)."""
    return df.filter(F.col(column) == F.lit(year))


def rows_of_borough(df: DataFrame, borough: str, column: str = "borough") -> DataFrame:
    """Rows of one borough, matched exactly as a bound value."""
    return df.filter(F.col(column) == F.lit(borough))


def rows_with_area_code(df: DataFrame, column: str = "lsoa_code") -> DataFrame:
    """Rows that carry a small-area code; empty or padded codes are kept."""
    return df.filter(F.col(column).isNotNull())


def incident_facts(incidents: DataFrame) -> DataFrame:
    """Positive base rows under the monthly column names.

    ``value`` becomes ``total_crimes`` and ``lsoa_code`` is kept.  Every
    additive measure gives the same answer over these rows as over the monthly
    table, without paying for the rollup's exact distinct count.
    """
    return positive_rows(incidents).select(
        *[F.col(src).alias(dst) for src, dst in BASE_TO_MONTHLY.items()],
        F.col("value").alias("total_crimes"),
        "lsoa_code",
    )


def monthly_rollup(incidents: DataFrame) -> DataFrame:
    """The monthly table: positive rows summed per year, month, borough and label.

    ``qtd_regioes_lsoa`` counts distinct non-NULL area codes of the cell's
    positive rows.  Keys compare exactly and NULL keys form their own groups.
    Spark plans the distinct count as a partial aggregate on (cell, area),
    one shuffle on that pair, and a tiny second shuffle on the cell, so no
    single cell or borough is ever gathered raw into one task.
    """
    return (
        incident_facts(incidents)
        .groupBy(*MONTHLY_KEYS)
        .agg(
            F.sum("total_crimes").alias("total_crimes"),
            F.count_distinct("lsoa_code").alias("qtd_regioes_lsoa"),
        )
    )


def rollup_audit(incidents: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Rows in and out of the rollup, the reduction and whether events survived.

    Without ``monthly`` the output side is derived in the same single pass:
    grouping by the five keys gives the rollup's rows and totals directly, so
    the base table is scanned once and only per-cell partial sums shuffle.
    With ``monthly`` (a stored rollup) its own rows and totals are audited.
    """
    keys = [F.col(src).alias(dst) for src, dst in BASE_TO_MONTHLY.items()]
    positive = F.col("value") > 0
    cells = incidents.groupBy(*keys).agg(
        F.count("*").alias("n_all"),
        F.sum("value").alias("sum_all"),
        F.count_if(positive).alias("n_positive"),
        F.sum(F.when(positive, F.col("value"))).alias("sum_positive"),
    )
    if monthly is None:
        stats = cells.agg(
            F.sum("n_all").alias("rows_in"),
            F.count_if(F.col("n_positive") > 0).alias("rows_out"),
            F.sum("sum_all").alias("events_in"),
            F.sum("sum_positive").alias("events_out"),
        )
    else:
        inputs = incidents.agg(
            F.count("*").alias("rows_in"), F.sum("value").alias("events_in")
        )
        outputs = monthly.agg(
            F.count("*").alias("rows_out"), F.sum("total_crimes").alias("events_out")
        )
        stats = inputs.unionByName(outputs, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("rows_in", "rows_out", "events_in", "events_out")]
        )
    return stats.select(
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out"),
        (
            F.lit(100.0)
            * F.try_divide(
                (F.col("rows_in") - F.col("rows_out")).cast("double"),
                F.col("rows_in").cast("double"),
            )
        ).alias("reduction_pct"),
        F.col("events_in").cast("bigint").alias("events_in"),
        F.col("events_out").cast("bigint").alias("events_out"),
        F.coalesce(
            F.col("events_in") == F.col("events_out"),
            F.col("events_in").isNull() & F.col("events_out").isNull(),
        ).alias("events_kept"),
    )


def _row_digest(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row; which values are NULL counts too."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(missing, *columns), F.xxhash64(*reversed(columns), missing)]


def base_quality_report(incidents: DataFrame) -> DataFrame:
    """Counts of zero, negative and missing values, missing keys and repeats.

    Distinct rows (NULL equal to NULL) are counted by a 128-bit digest of all
    seven columns.  Only digests are shuffled, 16 bytes a row however long its
    labels are, and they are dealt to tasks before they are compared: nearly
    all differ, so that comparing them earlier would fill memory and spill.
    The other counts need no shuffle and come from a scan of their own.
    """
    value = F.col("value")
    first, second = _row_digest([f.name for f in INCIDENTS_SCHEMA.fields])
    digests = incidents.select(first.alias("first"), second.alias("second")).repartition("first")
    distinct = digests.distinct().agg(F.count("*").alias("n"))
    counts = incidents.agg(
        F.count("*").alias("rows_total"),
        F.count_if(value > 0).alias("positive_rows"),
        F.count_if(value == 0).alias("zero_rows"),
        F.count_if(value < 0).alias("negative_rows"),
        F.count_if(value.isNull()).alias("null_value_rows"),
        F.count_if(F.col("lsoa_code").isNull()).alias("null_code_rows"),
        F.count_if(F.col("borough").isNull()).alias("null_borough_rows"),
        F.count_if(F.col("major_category").isNull()).alias("null_category_rows"),
    )
    return counts.crossJoin(distinct).select(*counts.columns, (F.col("rows_total") - F.col("n")).alias("repeated_rows"))
