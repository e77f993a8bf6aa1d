"""The import run: RAW layer plus the reports an analyst reads after landing it.

The monthly table is built once and stored (Parquet, by year) in the run's
folder; the RAW CSV layer and every sum-based report read that stored table,
so the base table is scanned for it only once.  Area coverage must count
distinct codes, so it reads the base table itself, touching only the borough
and code columns.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.rollup import monthly_rollup
from ..schema import DEFAULT_LEADER, RANKING_YEAR
from ..sources.layers import (
    export_raw,
    read_csv_layer,
    read_monthly_table,
    store_monthly_table,
)

REPORT_COLUMNS = ("section", "position", "item", "value")


@dataclass
class ImportReport:
    """Every table of one import run."""

    raw: DataFrame
    preview: DataFrame
    yearly_trend: DataFrame
    top_boroughs: DataFrame
    leader_series_tail: DataFrame
    boroughs: DataFrame
    borough_count: DataFrame
    areas_per_borough: DataFrame
    area_coverage: DataFrame

    def as_rows(self) -> DataFrame:
        """All sections stacked as ``(section, position, item, value)`` rows."""
        def ranked(df: DataFrame, order, item, value) -> DataFrame:
            return df.select(
                F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
                item.cast("string").alias("item"),
                value.cast("double").alias("value"),
            )

        parts = {
            "raw_rows": self.raw.agg(F.count("*").alias("n")).select(
                F.lit(1).cast("bigint").alias("position"), F.lit("rows").alias("item"), F.col("n").cast("double").alias("value")
            ),
            "preview": ranked(
                self.preview,
                [F.col(c).asc_nulls_first() for c in ("ano", "mes", "bairro", "categoria_principal", "subcategoria")],
                F.concat_ws("|", "ano", "mes", "bairro", "categoria_principal", "subcategoria"),
                F.col("total_crimes"),
            ),
            "yearly_trend": ranked(self.yearly_trend, ["ano"], F.col("ano"), F.col("total_crimes")),
            "top_boroughs": ranked(
                self.top_boroughs, [F.col("total_crimes").desc(), F.col("bairro").asc_nulls_first()], F.col("bairro"), F.col("total_crimes")
            ),
            "leader_series_tail": ranked(
                self.leader_series_tail, ["ano", "mes"], F.format_string("%d-%02d", "ano", "mes"), F.col("total_crimes")
            ),
            "boroughs": ranked(self.boroughs, ["bairro"], F.col("bairro"), F.lit(None)),
            "borough_count": self.borough_count.select(
                F.lit(1).cast("bigint").alias("position"), F.lit("boroughs").alias("item"), F.col("qtd_bairros").cast("double").alias("value")
            ),
            "areas_per_borough": ranked(
                self.areas_per_borough,
                [F.col("total_lsoas_unicos").desc(), F.col("bairro").asc_nulls_first()],
                F.col("bairro"),
                F.col("total_lsoas_unicos"),
            ),
            "area_coverage": self.area_coverage.select(
                F.explode(
                    F.array(
                        F.struct(F.lit(1).cast("bigint").alias("position"), F.lit("qtd_bairros").alias("item"), F.col("qtd_bairros").cast("double").alias("value")),
                        F.struct(F.lit(2).cast("bigint").alias("position"), F.lit("total_lsoas").alias("item"), F.col("total_lsoas").cast("double").alias("value")),
                        F.struct(F.lit(3).cast("bigint").alias("position"), F.lit("media_lsoas").alias("item"), F.col("media_lsoas").alias("value")),
                    )
                ).alias("e")
            ).select("e.*"),
        }
        out = None
        for section, frame in parts.items():
            frame = frame.select(F.lit(section).alias("section"), "position", "item", "value")
            out = frame if out is None else out.unionByName(frame)
        return out

    def sections(self) -> list[str]:
        return [f.name for f in fields(self)]


def import_report_run(
    spark: SparkSession,
    incidents: DataFrame,
    out_dir: str,
    year: int = RANKING_YEAR,
    default: str = DEFAULT_LEADER,
    k: int = 5,
) -> ImportReport:
    """Store the monthly table, land RAW, and build the import reports from them."""
    monthly_path, raw_path = f"{out_dir}/monthly", f"{out_dir}/raw"
    store_monthly_table(monthly_rollup(incidents), monthly_path)
    monthly = read_monthly_table(spark, monthly_path)
    export_raw(monthly, raw_path)
    return ImportReport(
        raw=read_csv_layer(spark, raw_path),
        preview=reports.preview(monthly),
        yearly_trend=reports.yearly_trend(monthly),
        top_boroughs=reports.top_boroughs(monthly, year, k),
        leader_series_tail=reports.series_tail(reports.leader_monthly_series(monthly, year, default)),
        boroughs=reports.distinct_boroughs(monthly),
        borough_count=reports.borough_count(monthly),
        areas_per_borough=reports.areas_per_borough(incidents),
        area_coverage=reports.area_coverage_summary(incidents),
    )
