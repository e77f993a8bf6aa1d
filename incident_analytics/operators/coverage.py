"""How widely offences spread over small areas, for any twelve months.

Distinct areas cannot be added up over months.  Each borough, category and month
therefore stores a sketch of its areas, a few kilobytes at most, and sketches of
several months combine to one that counts an area of all of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .series import with_calendar

PERIOD_MONTHS = 12
# Sketches of 4,096 registers: exact for a few hundred areas, then within about 2 %.
SKETCH_LOG_SIZE = 12


def monthly_area_sketches(facts: DataFrame) -> DataFrame:
    """``(bairro, categoria_principal, month, total_crimes, areas)``: the table to store.

    ``month`` is ``12 * ano + mes - 1`` and ``areas`` the sketch; facts without
    an area code count in the total only.
    """
    month = 12 * F.col("ano") + F.col("mes") - 1
    return facts.groupBy("bairro", "categoria_principal", month.alias("month")).agg(
        F.sum("total_crimes").alias("total_crimes"), F.hll_sketch_agg("lsoa_code", SKETCH_LOG_SIZE).alias("areas")
    )


def rolling_area_coverage(sketches: DataFrame) -> DataFrame:
    """Incidents and areas per borough and category in every twelve months in a row.

    ``ano`` and ``mes`` are a period's last month.  Periods lie between the first
    and the last month of the whole table; a history under a year has none.
    """
    first, last = sketches.agg(F.min("month"), F.max("month")).first()
    ends = F.sequence("month", F.col("month") + PERIOD_MONTHS - 1)
    whole = sketches.withColumn("month", F.explode(ends)).filter(
        F.col("month").between(F.lit(first) + PERIOD_MONTHS - 1, F.lit(last))
    )
    periods = whole.groupBy("bairro", "categoria_principal", "month").agg(
        F.sum("total_crimes").alias("total_crimes"), F.hll_union_agg("areas").alias("areas")
    )
    # A sketch made in one go also remembers the order its areas came in; a
    # combined one does not, so it is combined with itself.
    estimate = F.hll_sketch_estimate(F.hll_union("areas", "areas"))
    return with_calendar(periods).select(
        "bairro", "categoria_principal", "ano", "mes", "total_crimes", estimate.alias("lsoas_estimate")
    )
