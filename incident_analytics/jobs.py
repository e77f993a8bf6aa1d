"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``crime_by_lsoa``,
``monthly_extract`` and ``label_translations`` (one Parquet file each) and
returns a ``DataFrame``.  Jobs that write layers or keep stream state take
``out_dir``: a run replaces what an earlier one left there, and a stream goes on
from it.  Without it each run gets a new folder under the shared root named by
``spark.checkpoint.dir``, so that two runs never touch each other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .functions.names import normalize_columns
from .operators import cleaning, coverage, forecast, measures, patterns, profiling, repairs, reports, rollup, segments, trend
from .plans import analyst_sql, conformed, dashboard, etl, import_report, quarantine, relational_model
from .schema import (
    EXTRACT_TABLE,
    INCIDENTS_TABLE,
    RANKING_YEAR,
    VIOLENT_CATEGORIES,
    VIOLENT_CATEGORIES_READY,
)
from .sources import layers, tables
from .streaming import incremental
from .workspace import fresh_path, stored

# Borough used by the single-borough jobs; its apostrophe must survive.
SAMPLE_BOROUGH = "St Aldric's Vale"


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.incident_facts(tables.read_incidents(spark, tables_dir))


def _ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_table(
        tables.read_extract(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


# --- base-table filters and projections -------------------------------------


def base_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area code and borough of every base row."""
    return rollup.base_projection(tables.read_incidents(spark, tables_dir))


def positive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with at least one incident."""
    return rollup.positive_rows(tables.read_incidents(spark, tables_dir))


def rows_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows of the ranking year."""
    return rollup.rows_of_year(tables.read_incidents(spark, tables_dir), RANKING_YEAR)


def rows_of_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows of one borough whose name has an apostrophe."""
    return rollup.rows_of_borough(tables.read_incidents(spark, tables_dir), SAMPLE_BOROUGH)


def rows_with_area_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows that carry an area code."""
    return rollup.rows_with_area_code(tables.read_incidents(spark, tables_dir))


def translate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with categories under their reporting labels."""
    return cleaning.translate_categories(
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        column="major_category",
    )


def translate_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows with subcategories under their reporting labels."""
    return cleaning.translate_subcategories(
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        column="minor_category",
    )


# --- monthly table ------------------------------------------------------------


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table."""
    return rollup.monthly_rollup(tables.read_incidents(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the monthly table."""
    return reports.preview(rollup.monthly_rollup(tables.read_incidents(spark, tables_dir)))


def sorted_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table fully sorted by its keys."""
    return reports.sorted_monthly(rollup.monthly_rollup(tables.read_incidents(spark, tables_dir)))


def rollup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and events in and out of the rollup."""
    return rollup.rollup_audit(tables.read_incidents(spark, tables_dir))


def base_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero, negative, missing and repeated rows of the base table."""
    return rollup.base_quality_report(tables.read_incidents(spark, tables_dir))


def store_monthly_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the monthly table partitioned by year and read it back."""
    path = out_dir or fresh_path(spark, "monthly")
    layers.store_monthly_table(rollup.monthly_rollup(tables.read_incidents(spark, tables_dir)), path)
    return layers.read_monthly_table(spark, path)


def export_raw_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly table as RAW CSV and read it back."""
    path = out_dir or fresh_path(spark, "raw")
    layers.export_raw(rollup.monthly_rollup(tables.read_incidents(spark, tables_dir)), path)
    return layers.read_csv_layer(spark, path)


def raw_layer_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roll up and land the RAW layer, read back."""
    return etl.raw_layer_export(spark, tables.read_incidents(spark, tables_dir), out_dir or fresh_path(spark, "raw"))


# --- cleaning of the landed extract -------------------------------------------


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract under snake-case column names."""
    return normalize_columns(tables.read_extract(spark, tables_dir))


def drop_all_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract without all-empty rows."""
    return cleaning.drop_empty_rows(tables.read_extract(spark, tables_dir))


def drop_all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract without all-empty columns."""
    return cleaning.drop_empty_columns(tables.read_extract(spark, tables_dir))


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract with one copy of each repeated row."""
    return cleaning.drop_duplicate_rows(tables.read_extract(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after duplicate removal."""
    return profiling.duplicate_report(tables.read_extract(spark, tables_dir))


def empty_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns the cleaning removes as empty."""
    return profiling.empty_column_report(tables.read_extract(spark, tables_dir))


def coerce_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed extract, lower-cased names, numbers typed as bigint."""
    return cleaning.coerce_integers(normalize_columns(tables.read_extract(spark, tables_dir)))


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning chain over the landed extract."""
    return _ready(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row of a cleaning run."""
    return profiling.cleaning_audit(tables.read_extract(spark, tables_dir))


def untranslated_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed labels missing from the dictionary."""
    return profiling.untranslated_labels(
        tables.read_extract(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


def distinct_categories_translated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels left after cleaning and translation."""
    return profiling.cleaned_label_values(
        tables.read_extract(spark, tables_dir), tables.read_labels(spark, tables_dir), "categoria_principal"
    )


def subcategory_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten subcategory labels after cleaning, sorted."""
    values = profiling.cleaned_label_values(
        tables.read_extract(spark, tables_dir), tables.read_labels(spark, tables_dir), "subcategoria"
    )
    return profiling.value_sample(values, "subcategoria", 10)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the base table, the extract and READY."""
    return profiling.table_shape(
        {
            INCIDENTS_TABLE: tables.read_incidents(spark, tables_dir),
            EXTRACT_TABLE: tables.read_extract(spark, tables_dir),
            "ready": _ready(spark, tables_dir),
        }
    )


def export_ready_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table as READY CSV and read it back."""
    table = _ready(spark, tables_dir)
    path = out_dir or fresh_path(spark, "ready")
    layers.export_ready(table, path)
    return layers.read_csv_layer(spark, path, etl.ready_schema(table))


def ready_layer_cleaning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landed extract into READY CSV and read it back."""
    run = etl.ready_layer_cleaning(
        spark,
        tables.read_extract(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        out_dir or fresh_path(spark, "ready"),
    )
    return run.ready


def crime_etl_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole run from the base table to READY, returning READY read back."""
    run = etl.crime_etl_run(
        spark,
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        out_dir or fresh_path(spark, "etl"),
    )
    return run.ready


# --- reports ------------------------------------------------------------------


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per year, oldest first."""
    return reports.yearly_trend(_facts(spark, tables_dir))


def borough_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per borough over the whole period."""
    return reports.borough_totals(_facts(spark, tables_dir))


def borough_yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per borough and year."""
    return reports.borough_yearly_totals(_facts(spark, tables_dir))


def borough_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of one borough whose name has an apostrophe."""
    return reports.borough_monthly_series(_facts(spark, tables_dir), SAMPLE_BOROUGH)


def all_borough_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of every borough."""
    return reports.all_borough_monthly_series(_facts(spark, tables_dir))


def top_boroughs_2016(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five boroughs with the most incidents in the ranking year."""
    return reports.top_boroughs(_facts(spark, tables_dir), year=RANKING_YEAR, k=5)


def top_boroughs_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five boroughs with the most incidents in each year."""
    return reports.top_boroughs_per_year(_facts(spark, tables_dir), k=5)


def leading_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking year's leading borough, or the default name."""
    return reports.leading_borough(_facts(spark, tables_dir))


def leader_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole monthly series of the ranking year's leader."""
    return reports.leader_monthly_series(_facts(spark, tables_dir))


def leader_series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last ten months of the leader's series."""
    return reports.series_tail(reports.leader_monthly_series(_facts(spark, tables_dir)), 10)


def distinct_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough names in the monthly data, sorted."""
    return reports.distinct_boroughs(_facts(spark, tables_dir))


def borough_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of borough names in the monthly data."""
    return reports.borough_count(_facts(spark, tables_dir))


def areas_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct areas per borough from the base table, largest first."""
    return reports.areas_per_borough(tables.read_incidents(spark, tables_dir))


def area_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough groups, summed and mean area counts."""
    return reports.area_coverage_summary(tables.read_incidents(spark, tables_dir))


def area_coverage_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs with the most and the fewest areas."""
    return reports.area_coverage_extremes(tables.read_incidents(spark, tables_dir))


def approx_areas_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct areas per borough."""
    return reports.approx_areas_per_borough(tables.read_incidents(spark, tables_dir))


def dataset_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year range, boroughs and areas of the base table."""
    return reports.dataset_scope(tables.read_incidents(spark, tables_dir))


def approx_dataset_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year range with sketch estimates of boroughs and areas."""
    return reports.approx_dataset_scope(tables.read_incidents(spark, tables_dir))


def borough_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's yearly total against its previous year."""
    return reports.borough_yearly_change(_facts(spark, tables_dir))


def top_areas_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest areas of each borough."""
    return reports.top_areas_per_borough(tables.read_incidents(spark, tables_dir), k=3)


def borough_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough spellings that differ only by case, spaces or an apostrophe."""
    return profiling.borough_name_variants(tables.read_incidents(spark, tables_dir))


def subcategory_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcategories recorded under more than one category."""
    return profiling.subcategory_category_conflicts(tables.read_incidents(spark, tables_dir))


def borough_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of the city's monthly total."""
    return patterns.borough_monthly_share(_facts(spark, tables_dir))


def incident_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months far above the same month of earlier years, per borough and category."""
    return patterns.incident_surges(_facts(spark, tables_dir))


def incident_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few areas hold half of a borough's incidents, per year."""
    return patterns.incident_concentration(tables.read_incidents(spark, tables_dir))


def incident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents to expect per borough, category and month of the coming year."""
    return forecast.incident_forecast(_facts(spark, tables_dir))


def forecast_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's forecast errors, next to those of repeating the year before."""
    return forecast.forecast_check(_facts(spark, tables_dir))


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When incidents moved to a lastingly higher or lower level, per borough and category."""
    return trend.trend_breaks(_facts(spark, tables_dir))


def area_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small areas in five segments with a similar mix of offences."""
    return segments.area_segments(tables.read_incidents(spark, tables_dir), tables.read_labels(spark, tables_dir))


def rolling_area_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and areas reached per borough and category in every twelve months."""
    sketches = stored(coverage.monthly_area_sketches(_facts(spark, tables_dir)), "area-sketches")
    return coverage.rolling_area_coverage(sketches)


def restore_missing_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows, those without a borough under the one of their area."""
    return repairs.restore_missing_boroughs(tables.read_incidents(spark, tables_dir))


def label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed labels closest to those that the dictionary misses."""
    return repairs.label_suggestions(
        tables.read_incidents(spark, tables_dir), tables.read_extract(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


# --- dashboard measures -----------------------------------------------------------


def kpi_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline card: grand total of incidents."""
    return measures.kpi_total(_facts(spark, tables_dir))


def kpi_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline card: change from the first to the last year."""
    return measures.kpi_period_change(_facts(spark, tables_dir))


def kpi_violent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline card: share of violence against the person."""
    return measures.kpi_violent_share(_facts(spark, tables_dir), VIOLENT_CATEGORIES)


def kpi_critical_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline card: borough with the largest total."""
    return measures.kpi_critical_borough(_facts(spark, tables_dir))


def dashboard_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four headline cards in one row."""
    return measures.kpi_cards(_facts(spark, tables_dir), VIOLENT_CATEGORIES)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per month over all boroughs."""
    return measures.monthly_trend(_facts(spark, tables_dir))


def monthly_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest monthly total."""
    return measures.monthly_range(_facts(spark, tables_dir))


def borough_ranking_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time top ten boroughs with their places."""
    return measures.borough_ranking(_facts(spark, tables_dir), k=10)


def borough_category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per borough and translated category."""
    return measures.borough_category_breakdown(
        _facts(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


def seasonality_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translated category by month-of-year totals."""
    return measures.seasonality_matrix(_facts(spark, tables_dir), tables.read_labels(spark, tables_dir))


def category_seasonal_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean month-of-year total per translated category."""
    return measures.category_seasonal_mean(
        _facts(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


def seasonal_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three busiest months of every year."""
    return measures.seasonal_peaks(_facts(spark, tables_dir), k=3)


def borough_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's busiest month."""
    return measures.borough_peak_month(_facts(spark, tables_dir))


def extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly category totals of the base table against the cleaned landed extract."""
    labels = tables.read_labels(spark, tables_dir)
    ready = cleaning.clean_table(tables.read_extract(spark, tables_dir), labels)
    return measures.extract_reconciliation(_facts(spark, tables_dir), ready, labels)


def ready_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards from the cleaned extract."""
    return measures.kpi_cards(_ready(spark, tables_dir), VIOLENT_CATEGORIES_READY)


def ready_borough_category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough by category totals from the cleaned extract."""
    return measures.borough_category_breakdown(_ready(spark, tables_dir))


# --- whole runs, SQL and streams ------------------------------------------------


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst SQL with bound years over the three tables as named views."""
    return analyst_sql.run_sql(
        spark,
        tables_dir,
        analyst_sql.offence_spread_sql(),
        {"first_year": 2008, "last_year": 2016},
    )


def import_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import run: stored monthly table, RAW layer and its reports, stacked."""
    run = import_report.import_report_run(
        spark, tables.read_incidents(spark, tables_dir), fresh_path(spark, "import")
    )
    return run.as_rows()


def relational_model_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store calendar, borough, offence and fact tables; returns the facts with their names."""
    model = relational_model.relational_model_export(
        spark,
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        out_dir or fresh_path(spark, "model"),
    )
    return relational_model.with_names(model)


def conformed_monthly_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly table with one spelling per name, stored with the list of merged ones."""
    return conformed.conformed_run(spark, tables.read_incidents(spark, tables_dir), out_dir or fresh_path(spark, "conformed"))


def extract_quarantine_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landed extract into READY; returns the faulty rows that were set aside."""
    return quarantine.extract_quarantine_run(
        spark,
        tables.read_extract(spark, tables_dir),
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        out_dir or fresh_path(spark, "quarantine"),
    ).set_aside


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run to READY, then every dashboard table from READY, written and stacked."""
    out_dir = fresh_path(spark, "dashboard")
    run = etl.crime_etl_run(
        spark,
        tables.read_incidents(spark, tables_dir),
        tables.read_labels(spark, tables_dir),
        f"{out_dir}/layers",
    )
    # READY is one row per monthly cell; keeping it in memory while the five
    # tables are written spares four CSV parses (a lost copy is re-read).
    ready = run.ready.persist()
    try:
        dashboard.dashboard_refresh(ready).write(f"{out_dir}/tables")
    finally:
        ready.unpersist()
    return dashboard.Dashboard.read(spark, f"{out_dir}/tables").as_rows()


def streaming_monthly_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the base files present into the monthly table and read it back."""
    state = out_dir or fresh_path(spark, "monthly-stream")
    incremental.start_monthly_rollup_stream(spark, tables_dir, state, available_now=True).awaitTermination()
    return incremental.read_streamed_monthly(spark, state)


def streaming_areas_per_borough(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the base files present into the per-borough area counts and read them back."""
    state = out_dir or fresh_path(spark, "areas-stream")
    incremental.start_areas_stream(spark, tables_dir, state, available_now=True).awaitTermination()
    return incremental.read_streamed_areas(spark, state)
