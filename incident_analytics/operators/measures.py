"""Dashboard measures: headline cards, trend, ranking, breakdown and seasonality.

Every measure takes *facts* under the monthly column names, either the READY
table or the positive base rows from :func:`incident_facts`; only additive
sums are used, so both give the same figures.  Measures that show offence
categories under their reporting labels take the label dictionary: they
aggregate by the landed label first and translate the few resulting rows,
then aggregate again in case two labels map to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import label_dictionary, translate_column
from ..schema import CATEGORY_KIND, VIOLENT_CATEGORIES
from .ordering import largest_first, largest_first_key
from .reports import all_borough_monthly_series, top_boroughs

TOTAL = "total_crimes"
MONTHS = list(range(1, 13))


def _sum_total():
    return F.sum(TOTAL).alias(TOTAL)


def _percent(part, whole):
    return (F.lit(100.0) * F.try_divide(part.cast("double"), whole.cast("double")))


def kpi_total(facts: DataFrame) -> DataFrame:
    """One row: the grand total; NULL when there are no rows."""
    return facts.agg(_sum_total())


def _period_change(yearly: DataFrame) -> DataFrame:
    years = yearly.filter(F.col("ano").isNotNull())
    return years.agg(
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        F.min_by(TOTAL, "ano").alias("first_total"),
        F.max_by(TOTAL, "ano").alias("last_total"),
    ).withColumn(
        "change_pct", _percent(F.col("last_total") - F.col("first_total"), F.col("first_total"))
    )


def kpi_period_change(facts: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Percentage change between the totals of a first and a last year.

    By default the first and last years present are compared, whole years
    even when the last one is incomplete.  ``start`` and ``end`` restrict the
    years considered.  A zero first-year total gives NULL.
    """
    if start is not None:
        facts = facts.filter(F.col("ano") >= F.lit(start))
    if end is not None:
        facts = facts.filter(F.col("ano") <= F.lit(end))
    return _period_change(facts.groupBy("ano").agg(_sum_total()))


def _violent_sum(categories: Sequence[str]):
    return F.sum(
        F.when(F.col("categoria_principal").isin(*categories), F.col(TOTAL)).otherwise(F.lit(0))
    )


def kpi_violent_share(facts: DataFrame, categories: Sequence[str] = VIOLENT_CATEGORIES) -> DataFrame:
    """Share of all incidents in the given categories (exact label match)."""
    return facts.agg(
        _violent_sum(categories).alias("violent_total"), _sum_total()
    ).withColumn("violent_share_pct", _percent(F.col("violent_total"), F.col(TOTAL)))


def kpi_critical_borough(facts: DataFrame) -> DataFrame:
    """The borough with the largest all-time total, and that total."""
    return top_boroughs(facts, year=None, k=1)


def kpi_cards(facts: DataFrame, categories: Sequence[str] = VIOLENT_CATEGORIES) -> DataFrame:
    """All four headline cards in one row, from a single scan of the facts.

    One aggregation over the grouping sets (year), (borough) and () yields
    the yearly totals, the borough totals and the grand totals at once;
    Spark combines them map-side and shuffles only those few partial rows.
    A final one-row aggregate picks the cards from them, so no branch of the
    plan reads the facts a second time and nothing is joined.
    """
    sets = facts.groupingSets([["ano"], ["bairro"], []], "ano", "bairro").agg(
        _sum_total(),
        _violent_sum(categories).alias("violent_total"),
        F.grouping_id().alias("gid"),
    )
    by_year = (F.col("gid") == 1) & F.col("ano").isNotNull()
    by_borough = F.col("gid") == 2
    grand = F.col("gid") == 3
    year_key = F.when(by_year, F.col("ano"))
    first_total = F.min_by(TOTAL, year_key)
    last_total = F.max_by(TOTAL, year_key)
    critical = F.min_by(
        F.struct(F.col("bairro"), F.col(TOTAL)),
        F.when(by_borough, largest_first_key(TOTAL, "bairro")),
    )
    cards = sets.agg(
        F.max(F.when(grand, F.col(TOTAL))).alias(TOTAL),
        _percent(last_total - first_total, first_total).alias("change_pct"),
        _percent(F.max(F.when(grand, F.col("violent_total"))), F.max(F.when(grand, F.col(TOTAL)))).alias(
            "violent_share_pct"
        ),
        critical.alias("critical"),
    )
    return cards.select(
        TOTAL,
        "change_pct",
        "violent_share_pct",
        F.col("critical.bairro").alias("critical_bairro"),
        F.col(f"critical.{TOTAL}").alias("critical_total"),
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """``(ano, mes, total_crimes)`` over all boroughs, in time order."""
    return facts.groupBy("ano", "mes").agg(_sum_total()).orderBy("ano", "mes")


def monthly_range(facts: DataFrame) -> DataFrame:
    """Lowest and highest monthly total; NULL when there are no months."""
    months = facts.groupBy("ano", "mes").agg(_sum_total())
    return months.agg(F.min(TOTAL).alias("min_total"), F.max(TOTAL).alias("max_total"))


def borough_ranking(facts: DataFrame, k: int = 10) -> DataFrame:
    """All-time top ``k`` boroughs with their places (``posicao``, ``bairro``, ``total_crimes``).

    The top ``k`` are taken first, so the numbering window sees ``k`` rows.
    """
    top = top_boroughs(facts, year=None, k=k)
    return top.select(
        F.row_number().over(Window.orderBy(*largest_first())).cast("bigint").alias("posicao"),
        "bairro",
        TOTAL,
    )


def _translated(df: DataFrame, labels: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Translate ``categoria_principal`` of a pre-aggregated frame, then re-aggregate."""
    if labels is None:
        return df
    translated = translate_column(df, "categoria_principal", label_dictionary(labels, CATEGORY_KIND))
    return translated.groupBy(*keys).agg(_sum_total())


def borough_category_breakdown(facts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``(bairro, categoria_principal, total_crimes)``, categories under reporting labels."""
    keys = ["bairro", "categoria_principal"]
    return _translated(facts.groupBy(*keys).agg(_sum_total()), labels, keys)


def _category_months(facts: DataFrame, labels: DataFrame | None) -> DataFrame:
    keys = ["categoria_principal", "mes"]
    return _translated(facts.groupBy(*keys).agg(_sum_total()), labels, keys)


def seasonality_matrix(facts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Category x month-of-year totals summed over years, as columns ``m01`` to ``m12``.

    A month without rows stays NULL, not 0.  The pivot values are fixed, so
    Spark needs no extra job to find them.
    """
    pivoted = (
        _category_months(facts, labels)
        .groupBy("categoria_principal")
        .pivot("mes", MONTHS)
        .agg(F.sum(TOTAL))
    )
    return pivoted.select(
        "categoria_principal",
        *[F.col(str(m)).cast("bigint").alias(f"m{m:02d}") for m in MONTHS],
    )


def category_seasonal_mean(facts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per category, the plain mean of its month-of-year totals (months with rows only)."""
    return _category_months(facts, labels).groupBy("categoria_principal").agg(
        F.avg(TOTAL).alias("media_mensal")
    )


def seasonal_peaks(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest months of every year: ``(ano, posicao, mes, total_crimes)``."""
    months = facts.groupBy("ano", "mes").agg(_sum_total())
    w = Window.partitionBy("ano").orderBy(F.col(TOTAL).desc_nulls_last(), F.col("mes").asc())
    return (
        months.withColumn("posicao", F.row_number().over(w).cast("bigint"))
        .filter(F.col("posicao") <= k)
        .select("ano", "posicao", "mes", TOTAL)
    )


def borough_peak_month(facts: DataFrame) -> DataFrame:
    """Each borough's busiest ``(ano, mes)`` and its total; ties to the earliest month.

    Picked with ``min_by`` inside an aggregate rather than a window: each task
    keeps one candidate per borough and only those candidates are shuffled,
    so a borough with a long series never moves whole.
    """
    series = all_borough_monthly_series(facts)
    pick = F.min_by(
        F.struct("ano", "mes", TOTAL),
        F.struct(F.col(TOTAL).isNull(), F.lit(0) - F.col(TOTAL), F.col("ano"), F.col("mes")),
    )
    return series.groupBy("bairro").agg(pick.alias("peak")).select(
        "bairro", "peak.ano", "peak.mes", F.col(f"peak.{TOTAL}").alias(TOTAL)
    )


def extract_reconciliation(facts: DataFrame, ready: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Yearly totals per reporting category: base facts against a cleaned extract.

    ``facts`` carry landed labels (translated here with ``labels``); ``ready``
    is already translated.  Both sides are aggregated to (year, category)
    before they meet, so the full outer join only sees a few hundred rows.
    A category missing on one side shows NULL there; ``difference`` is
    ``landed_total - base_total``.
    """
    keys = ["ano", "categoria_principal"]
    base = _translated(facts.groupBy(*keys).agg(_sum_total()), labels, keys).withColumnRenamed(TOTAL, "base_total")
    landed = ready.groupBy(*keys).agg(F.sum(TOTAL).alias("landed_total"))
    joined = base.join(
        landed,
        (base["ano"].eqNullSafe(landed["ano"]))
        & (base["categoria_principal"].eqNullSafe(landed["categoria_principal"])),
        "full_outer",
    )
    return joined.select(
        F.coalesce(base["ano"], landed["ano"]).alias("ano"),
        F.coalesce(base["categoria_principal"], landed["categoria_principal"]).alias("categoria_principal"),
        "base_total",
        "landed_total",
        (F.col("landed_total") - F.col("base_total")).alias("difference"),
    )
