"""Import reports: trends, rankings, series, borough lists and area coverage.

Sum-based reports take *facts*: rows under the monthly column names (``ano``,
``mes``, ``bairro``, ``categoria_principal``, ``subcategoria``,
``total_crimes``).  That is either the monthly table itself or the positive
base rows from :func:`incident_facts`; sums agree on both.  Coverage reports
take the base table, because distinct areas cannot be rebuilt from the monthly
table's per-cell counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DEFAULT_LEADER, MONTHLY_COLUMNS, MONTHLY_KEYS, RANKING_YEAR
from .ordering import largest_first, largest_first_key
from .rollup import rows_with_area_code

TOTAL = "total_crimes"


def _sum_total():
    return F.sum(TOTAL).alias(TOTAL)


def sort_rows(df: DataFrame, keys) -> DataFrame:
    """Full sort on one or more keys (column names or sort expressions)."""
    return df.orderBy(*keys)


def sorted_monthly(monthly: DataFrame) -> DataFrame:
    """The monthly table sorted by its five keys, NULL first, binary string order."""
    return monthly.select(*MONTHLY_COLUMNS).orderBy(*[F.col(k).asc_nulls_first() for k in MONTHLY_KEYS])


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Up to ``n`` whole rows of the monthly table's seven columns.

    Without ``order_by`` any rows may come back, and Spark stops reading as
    soon as it has them.
    """
    out = df.select(*MONTHLY_COLUMNS)
    if order_by is not None:
        out = out.orderBy(*order_by)
    return out.limit(n)


def yearly_trend(facts: DataFrame) -> DataFrame:
    """``(ano, total_crimes)``, oldest year first."""
    return facts.groupBy("ano").agg(_sum_total()).orderBy("ano")


def borough_totals(facts: DataFrame, year: int | None = None) -> DataFrame:
    """``(bairro, total_crimes)``; a NULL borough is its own group."""
    if year is not None:
        facts = facts.filter(F.col("ano") == F.lit(year))
    return facts.groupBy("bairro").agg(_sum_total())


def borough_yearly_totals(facts: DataFrame) -> DataFrame:
    """``(bairro, ano, total_crimes)`` for every borough and year with rows."""
    return facts.groupBy("bairro", "ano").agg(_sum_total())


def borough_monthly_series(facts: DataFrame, borough: str) -> DataFrame:
    """``(ano, mes, total_crimes)`` of one borough, matched exactly, in time order."""
    return (
        facts.filter(F.col("bairro") == F.lit(borough))
        .groupBy("ano", "mes")
        .agg(_sum_total())
        .orderBy("ano", "mes")
    )


def all_borough_monthly_series(facts: DataFrame) -> DataFrame:
    """``(bairro, ano, mes, total_crimes)`` for every borough at once; no gap filling."""
    return facts.groupBy("bairro", "ano", "mes").agg(_sum_total())


def top_boroughs(facts: DataFrame, year: int | None = RANKING_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` largest boroughs of a year (all years with ``year=None``).

    Ties at place ``k`` are cut; the name first in binary order wins.  Planned
    as ``TakeOrderedAndProject``: each task keeps its top ``k`` only.
    """
    return borough_totals(facts, year).orderBy(*largest_first()).limit(k)


def top_boroughs_per_year(facts: DataFrame, k: int = 5) -> DataFrame:
    """Places 1 to ``k`` of every year as ``(ano, posicao, bairro, total_crimes)``.

    The rank filter lets Spark cut each year to ``k`` rows per task before the
    window's shuffle.
    """
    w = Window.partitionBy("ano").orderBy(*largest_first())
    return (
        borough_yearly_totals(facts)
        .withColumn("posicao", F.row_number().over(w).cast("bigint"))
        .filter(F.col("posicao") <= k)
        .select("ano", "posicao", "bairro", TOTAL)
    )


def leading_borough(
    facts: DataFrame, year: int = RANKING_YEAR, default: str = DEFAULT_LEADER
) -> DataFrame:
    """One row: the year's top borough, or ``default`` only if the year has no rows.

    A NULL borough that leads is returned as NULL; the default is not used.
    """
    totals = borough_totals(facts, year)
    return totals.agg(
        F.min_by("bairro", largest_first_key(TOTAL, "bairro")).alias("leader"),
        F.count("*").alias("groups"),
    ).select(
        F.when(F.col("groups") == 0, F.lit(default)).otherwise(F.col("leader")).alias("bairro")
    )


def leader_monthly_series(
    facts: DataFrame, year: int = RANKING_YEAR, default: str = DEFAULT_LEADER
) -> DataFrame:
    """The whole monthly series, over all years, of the borough that led ``year``.

    The one-row leader is broadcast into a semi join, so the series is found
    in a single plan with no value passing through Spark's driver.  Spark
    pushes the year filter of the leader's branch into its scan and the semi
    join below the series aggregation, so only the ranking year's rows and
    the leader's own rows are aggregated.  A NULL leader matches nothing.
    """
    series = all_borough_monthly_series(facts)
    leader = leading_borough(series, year, default)
    return (
        series.join(F.broadcast(leader), "bairro", "left_semi")
        .select("ano", "mes", TOTAL)
        .orderBy("ano", "mes")
    )


def series_tail(series: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` points of a monthly series, oldest first."""
    return (
        series.orderBy(F.col("ano").desc(), F.col("mes").desc())
        .limit(n)
        .orderBy("ano", "mes")
    )


def distinct_boroughs(facts: DataFrame) -> DataFrame:
    """Distinct non-NULL borough names, ascending in binary order."""
    return (
        facts.filter(F.col("bairro").isNotNull())
        .select("bairro")
        .distinct()
        .orderBy("bairro")
    )


def borough_count(facts: DataFrame) -> DataFrame:
    """Number of distinct non-NULL borough names, as ``qtd_bairros``."""
    return facts.agg(F.count_distinct("bairro").alias("qtd_bairros"))


def _area_counts(incidents: DataFrame) -> DataFrame:
    return (
        rows_with_area_code(incidents)
        .groupBy(F.col("borough").alias("bairro"))
        .agg(F.count_distinct("lsoa_code").alias("total_lsoas_unicos"))
    )


def areas_per_borough(incidents: DataFrame) -> DataFrame:
    """Distinct area codes per borough from the base table, zero rows included.

    Largest first, ties by name.  The distinct count shuffles (borough, code)
    pairs after a map-side dedup, so a borough holding many rows does not
    land in one task.
    """
    return _area_counts(incidents).orderBy(*largest_first("total_lsoas_unicos"))


def area_coverage_summary(incidents: DataFrame) -> DataFrame:
    """Number of borough groups (NULL included), their summed and mean area counts."""
    return _area_counts(incidents).agg(
        F.count("*").alias("qtd_bairros"),
        F.sum("total_lsoas_unicos").cast("bigint").alias("total_lsoas"),
        F.avg("total_lsoas_unicos").alias("media_lsoas"),
    )


def area_coverage_extremes(incidents: DataFrame) -> DataFrame:
    """Boroughs with the most and the fewest distinct areas (NULL borough left out)."""
    counts = _area_counts(incidents).filter(F.col("bairro").isNotNull())
    n = F.col("total_lsoas_unicos")
    most = F.min_by(F.struct(F.col("bairro"), n), F.struct(F.lit(0) - n, F.col("bairro")))
    fewest = F.min_by(F.struct(F.col("bairro"), n), F.struct(n, F.col("bairro")))
    return counts.agg(most.alias("most"), fewest.alias("fewest")).select(
        F.col("most.bairro").alias("most_bairro"),
        F.col("most.total_lsoas_unicos").alias("most_lsoas"),
        F.col("fewest.bairro").alias("fewest_bairro"),
        F.col("fewest.total_lsoas_unicos").alias("fewest_lsoas"),
    )


def _sketch_count(col: str, lg_k: int):
    """Distinct-count estimate from a HyperLogLog sketch with ``2**lg_k`` slots.

    Small sets are kept exactly inside the sketch, so counts below a few
    thousand come out exact; larger ones carry about ``1.04 / sqrt(2**lg_k)``
    relative error (0.8% at the default).  Sketches merge across tasks, so a
    task ships one small sketch per group instead of its distinct values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint")


def approx_areas_per_borough(incidents: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct area codes per borough (NULL borough its own row)."""
    return (
        rows_with_area_code(incidents)
        .groupBy(F.col("borough").alias("bairro"))
        .agg(_sketch_count("lsoa_code", lg_k).alias("lsoas_estimate"))
    )


def dataset_scope(incidents: DataFrame) -> DataFrame:
    """First and last year, distinct boroughs and distinct area codes of the base table."""
    return incidents.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("borough").alias("boroughs"),
        F.count_distinct("lsoa_code").alias("lsoas"),
    )


def approx_dataset_scope(incidents: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact year range with sketch estimates of distinct boroughs and areas, in one pass."""
    return incidents.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        _sketch_count("borough", lg_k).alias("boroughs_estimate"),
        _sketch_count("lsoa_code", lg_k).alias("lsoas_estimate"),
    )


def borough_yearly_change(facts: DataFrame) -> DataFrame:
    """Each borough's yearly total next to its previous year's, with the change in percent.

    ``previous_total`` is the total of the borough's previous year with rows
    (NULL for its first year); ``change_pct`` is NULL when that is absent or 0.
    The window runs over the per-borough yearly totals, a few rows per borough.
    """
    w = Window.partitionBy("bairro").orderBy("ano")
    yearly = borough_yearly_totals(facts)
    return yearly.select(
        "bairro",
        "ano",
        TOTAL,
        F.lag(TOTAL).over(w).alias("previous_total"),
        F.lag("ano").over(w).alias("previous_ano"),
    ).select(
        "bairro",
        "ano",
        TOTAL,
        "previous_ano",
        "previous_total",
        (
            F.lit(100.0)
            * F.try_divide(
                (F.col(TOTAL) - F.col("previous_total")).cast("double"),
                F.col("previous_total").cast("double"),
            )
        ).alias("change_pct"),
    )


def top_areas_per_borough(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` areas with the most incidents in each borough, with their places.

    Sums positive values per (borough, area); rows without an area code are
    left out.  Ties go to the area code first in binary order.  The rank
    filter lets Spark keep only ``k`` rows per borough in each task before the
    window's shuffle, so a borough holding many areas does not gather them all
    in one task.
    """
    totals = (
        incidents.filter((F.col("value") > 0) & F.col("lsoa_code").isNotNull())
        .groupBy(F.col("borough").alias("bairro"), "lsoa_code")
        .agg(F.sum("value").alias(TOTAL))
    )
    w = Window.partitionBy("bairro").orderBy(F.col(TOTAL).desc(), F.col("lsoa_code").asc())
    return (
        totals.withColumn("posicao", F.row_number().over(w).cast("bigint"))
        .filter(F.col("posicao") <= k)
        .select("bairro", "posicao", "lsoa_code", TOTAL)
    )
