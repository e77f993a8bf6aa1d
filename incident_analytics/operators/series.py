"""Monthly series without gaps, one row per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import stored


def monthly_series(facts: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, first_month, totals)``: each series' total in every month of the table.

    Months are numbered ``12 * ano + mes - 1`` and run from the first to the
    last one in ``facts``, the same for all series; a month without rows counts
    0.  The facts are summed per series and month and these sums stored, so that
    the facts are scanned once and a series is as long as the history, however
    many rows it comes from.
    """
    month = (12 * F.col("ano") + F.col("mes") - 1).alias("month")
    totals = stored(facts.groupBy(*keys, month).agg(F.sum("total_crimes").alias("total")), "monthly-series")
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    known = F.map_from_entries(F.collect_list(F.struct("month", "total")))
    months = F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))
    return (
        totals.groupBy(*keys)
        .agg(known.alias("known"))
        .select(
            *keys,
            F.lit(first).cast("bigint").alias("first_month"),
            F.transform(months, lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0))).alias("totals"),
        )
    )


def with_calendar(df: DataFrame, month: str = "month") -> DataFrame:
    """A numbered month as ``ano`` and ``mes``."""
    return df.withColumns({"ano": F.floor(F.col(month) / 12), "mes": F.col(month) % 12 + 1}).drop(month)
