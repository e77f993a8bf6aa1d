"""Recomputing every table behind the dashboard from the READY layer.

READY is small (one row per monthly cell), so each table is a short
aggregation of it; the tables are written as Parquet folders for the
reporting tool, each replaced on a rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import measures
from ..schema import VIOLENT_CATEGORIES_READY

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]
_TABLES = ("kpi_cards", "monthly_trend", "borough_ranking", "borough_category_breakdown", "seasonality_matrix")


@dataclass
class Dashboard:
    """The dashboard's tables."""

    kpi_cards: DataFrame
    monthly_trend: DataFrame
    borough_ranking: DataFrame
    borough_category_breakdown: DataFrame
    seasonality_matrix: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in _TABLES}

    def write(self, out_dir: str) -> None:
        """Write every table as ``<out_dir>/<table>`` Parquet, replacing earlier output."""
        for name, frame in self.tables().items():
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, out_dir: str) -> "Dashboard":
        """The tables as written by :meth:`write`."""
        return cls(**{name: spark.read.parquet(f"{out_dir}/{name}") for name in _TABLES})

    def as_rows(self) -> DataFrame:
        """All tables stacked as ``(table_name, item, measure, value)`` rows."""
        cards = self.kpi_cards.select(
            F.explode(
                F.array(
                    F.struct(F.lit("total_crimes").alias("measure"), F.col("total_crimes").cast("double").alias("value"), F.lit(None).cast("string").alias("item")),
                    F.struct(F.lit("change_pct").alias("measure"), F.col("change_pct").alias("value"), F.lit(None).cast("string").alias("item")),
                    F.struct(F.lit("violent_share_pct").alias("measure"), F.col("violent_share_pct").alias("value"), F.lit(None).cast("string").alias("item")),
                    F.struct(F.lit("critical_total").alias("measure"), F.col("critical_total").cast("double").alias("value"), F.col("critical_bairro").alias("item")),
                )
            ).alias("e")
        ).select(F.lit("kpi_cards").alias("table_name"), "e.item", "e.measure", "e.value")
        trend = self.monthly_trend.select(
            F.lit("monthly_trend").alias("table_name"),
            F.format_string("%d-%02d", "ano", "mes").alias("item"),
            F.lit("total_crimes").alias("measure"),
            F.col("total_crimes").cast("double").alias("value"),
        )
        ranking = self.borough_ranking.select(
            F.lit("borough_ranking").alias("table_name"),
            F.col("bairro").alias("item"),
            F.format_string("posicao_%02d", "posicao").alias("measure"),
            F.col("total_crimes").cast("double").alias("value"),
        )
        breakdown = self.borough_category_breakdown.select(
            F.lit("borough_category_breakdown").alias("table_name"),
            F.concat_ws("|", "bairro", "categoria_principal").alias("item"),
            F.lit("total_crimes").alias("measure"),
            F.col("total_crimes").cast("double").alias("value"),
        )
        seasonality = self.seasonality_matrix.select(
            F.lit("seasonality_matrix").alias("table_name"),
            F.col("categoria_principal").alias("item"),
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MONTH_COLUMNS])
            ).alias("e"),
        ).select("table_name", "item", "e.measure", "e.value")
        out = cards
        for part in (trend, ranking, breakdown, seasonality):
            out = out.unionByName(part)
        return out


def dashboard_refresh(ready: DataFrame, violent_categories=VIOLENT_CATEGORIES_READY, k: int = 10) -> Dashboard:
    """Every dashboard table from a READY table (labels already translated)."""
    return Dashboard(
        kpi_cards=measures.kpi_cards(ready, violent_categories),
        monthly_trend=measures.monthly_trend(ready),
        borough_ranking=measures.borough_ranking(ready, k),
        borough_category_breakdown=measures.borough_category_breakdown(ready),
        seasonality_matrix=measures.seasonality_matrix(ready),
    )
