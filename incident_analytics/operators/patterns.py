"""Where and when incidents pile up: monthly shares, surges and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Earlier years that a month must have before it is judged.
SURGE_YEARS = 3


def borough_monthly_share(facts: DataFrame) -> DataFrame:
    """Each borough's monthly total, the city's, and the one as a percentage of the other.

    ``facts`` are the positive base rows.  They are summed per borough and
    month once; the city's totals are sums of those few rows.
    """
    totals = facts.groupBy("bairro", "ano", "mes").agg(F.sum("total_crimes").alias("total_crimes"))
    city = F.sum("total_crimes").over(W.partitionBy("ano", "mes"))
    return totals.withColumn("city_total", city).withColumn(
        "share_pct", 100 * F.col("total_crimes").cast("double") / F.col("city_total")
    )


def incident_surges(facts: DataFrame) -> DataFrame:
    """Monthly totals far above the same month of earlier years, per borough and category.

    A total surges when it exceeds the mean of the earlier years by more than
    three times that mean's square root, or by more than 3 where the mean is
    below 1.  Years in which the table has the month but the borough and
    category have no incidents count as zero; months with fewer than
    ``SURGE_YEARS`` earlier years are not judged.
    """
    series = ["bairro", "categoria_principal", "mes"]
    totals = facts.groupBy(*series, "ano").agg(F.sum("total_crimes").alias("total_crimes"))
    present = totals.select("ano", "mes").distinct()
    years = present.withColumn("earlier_years", F.row_number().over(W.partitionBy("mes").orderBy("ano")) - 1)
    before = W.partitionBy(*series).orderBy("ano").rowsBetween(W.unboundedPreceding, -1)
    expected = F.col("earlier_total") / F.col("earlier_years")
    margin = F.when(F.col("expected_crimes") < 1, 3.0).otherwise(3 * F.sqrt("expected_crimes"))
    return (
        totals.withColumn("earlier_total", F.coalesce(F.sum("total_crimes").over(before), F.lit(0)))
        .join(years, ["ano", "mes"])
        .filter(F.col("earlier_years") >= SURGE_YEARS)
        .withColumn("expected_crimes", expected)
        .withColumn("limit_crimes", F.col("expected_crimes") + margin)
        .filter(F.col("total_crimes") > F.col("limit_crimes"))
        .select("bairro", "categoria_principal", "ano", "mes", "total_crimes", "expected_crimes", "limit_crimes")
    )


def incident_concentration(incidents: DataFrame) -> DataFrame:
    """Per borough and year, the fewest small areas that hold half of all incidents.

    Area codes are compared without outer spaces and in upper case; rows
    without one are left out.  Areas of equal totals are counted together, so
    what is put in order grows with the different totals, not with the areas.
    """
    group = ["bairro", "ano"]
    positive = F.when(F.col("value") > 0, F.col("value")).otherwise(0)
    areas = (
        incidents.filter(F.col("lsoa_code").isNotNull())
        .groupBy(F.col("borough").alias("bairro"), F.col("year").alias("ano"), F.upper(F.trim("lsoa_code")).alias("code"))
        .agg(F.sum(positive).alias("crimes"))
    )
    levels = areas.groupBy(*group, "crimes").agg(F.count("*").alias("areas"))
    busier = W.partitionBy(*group).orderBy(F.desc("crimes")).rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy(*group)
    held = F.col("crimes") * F.col("areas")
    # Twice what is still missing for half, rounded up to whole areas of this level.
    missing = F.col("total_crimes") - 2 * F.col("held_before")
    return (
        levels.withColumn("total_lsoas", F.sum("areas").over(whole))
        .withColumn("total_crimes", F.sum(held).over(whole))
        .withColumn("areas_before", F.coalesce(F.sum("areas").over(busier), F.lit(0)))
        .withColumn("held_before", F.coalesce(F.sum(held).over(busier), F.lit(0)))
        .filter((missing > 0) & (missing <= 2 * held))
        .withColumn("lsoas_half", F.col("areas_before") + F.ceil(missing / (2 * F.col("crimes"))))
        .select(*group, "total_lsoas", "total_crimes", "lsoas_half", (100.0 * F.col("lsoas_half") / F.col("total_lsoas")).alias("half_pct"))
    )
