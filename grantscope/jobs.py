"""Runnable jobs: each takes a session and the folder holding the raw extracts.

These are the entry points a scheduler or a notebook calls.  Each builds on
the clean tables of the extracts in ``source_dir`` (one Parquet file per
extract, named after it) and returns the job's result as a DataFrame.  Jobs
that write (loads, exports, layouts) write under a fresh folder inside the
shared folder named by ``spark.checkpoint.dir``.

The clean tables of a drop are lazy DataFrames built once per Spark
session and shared by later jobs on the same drop, so each job only adds
its own steps to plans that are already analysed.  A drop folder is treated
as immutable; after replacing its files in place call :func:`forget_drop`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans import (
    analytics,
    approximate,
    catalogue,
    charts,
    identities,
    lookups,
    places,
    queries,
    report,
    sectors,
    trends,
    validation,
    warehouse,
    wording,
)
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.sql_runner import SECTOR_LEADERS_SQL, run_sql
from grantscope.session import new_run_dir
from grantscope.sources.extracts import Extracts, read_side_table


_DROPS: dict[tuple[str, int, str], CleanTables] = {}


def _drop_key(spark: SparkSession, source_dir: str) -> tuple[str, int, str]:
    # The stored plans keep their session alive, so its id is not used again.
    return spark.sparkContext.applicationId, id(spark), source_dir.rstrip("/")


def clean_tables(spark: SparkSession, source_dir: str) -> CleanTables:
    """The (lazy) clean tables of one drop, shared by the jobs of this session."""
    key = _drop_key(spark, source_dir)
    if key not in _DROPS:
        _DROPS[key] = CleanTables(Extracts(spark, source_dir))
    return _DROPS[key]


def forget_drop(spark: SparkSession, source_dir: str) -> None:
    """Drop the shared plans of ``source_dir`` so the next job reads its files afresh."""
    _DROPS.pop(_drop_key(spark, source_dir), None)


def _stored_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    folder = new_run_dir(spark, "clean-" + name.replace("_", "-"))
    return warehouse.store_clean_table(clean_tables(spark, source_dir), name, folder)


def _reported(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    """A result written as a headed CSV report and read back."""
    return warehouse.stored_report(result, new_run_dir(spark, "report"), name)


# ---------------------------------------------------------------- cleaning
def clean_patents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "patents")


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_tables(spark, source_dir).locations


def clean_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "inventors")


def clean_patent_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "patent_inventors")


def clean_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "companies")


def clean_patent_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "patent_companies")


def clean_classifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_table(spark, source_dir, "patent_classifications")


# ---------------------------------------------------------------- queries
def top_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reported(spark, queries.top_inventors(clean_tables(spark, source_dir)), "top_inventors")


def top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reported(spark, queries.top_companies(clean_tables(spark, source_dir)), "top_companies")


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reported(spark, queries.top_countries(clean_tables(spark, source_dir)), "top_countries")


def yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reported(spark, queries.yearly_trends(clean_tables(spark, source_dir)), "yearly_trends")


def patents_with_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.patents_with_leads(clean_tables(spark, source_dir))


def sector_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reported(spark, queries.sector_ranking(clean_tables(spark, source_dir)), "sector_ranking")


def ranked_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.ranked_inventors(clean_tables(spark, source_dir))


def rankings_by_country(spark: SparkSession, source_dir: str, country: str = "US") -> DataFrame:
    return queries.rankings_by_country(clean_tables(spark, source_dir), country)


def top_n_resorted(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return queries.top_n_resorted(clean_tables(spark, source_dir), n)


def top_inventors_resorted(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return queries.top_inventors_resorted(clean_tables(spark, source_dir), n)


def country_filter_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    return queries.country_filter_choices(clean_tables(spark, source_dir))


# ---------------------------------------------------------------- derived analytics
def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.yoy_growth(clean_tables(spark, source_dir))


def decade_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.decade_totals(clean_tables(spark, source_dir))


def five_year_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.five_year_snapshots(clean_tables(spark, source_dir))


def annotate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    milestones = read_side_table(spark, source_dir, "year_milestones")
    return analytics.annotate_events(clean_tables(spark, source_dir), milestones)


def top_with_others(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_with_others(clean_tables(spark, source_dir))


def inventor_nationality_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.inventor_nationality_mix(clean_tables(spark, source_dir))


def company_country_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.company_country_mix(clean_tables(spark, source_dir))


def sector_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sector_shares(clean_tables(spark, source_dir))


def country_growth_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    rates = read_side_table(spark, source_dir, "growth_rates")
    return analytics.country_growth_projection(clean_tables(spark, source_dir), rates)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.headline_kpis(clean_tables(spark, source_dir))


def linear_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.linear_trend_fit(clean_tables(spark, source_dir))


def quadratic_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.quadratic_trend_fit(clean_tables(spark, source_dir))


def trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.trend_forecast(clean_tables(spark, source_dir))


# ---------------------------------------------------------------- per-group series
def country_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_yearly_trends(clean_tables(spark, source_dir))


def company_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.company_yearly_trends(clean_tables(spark, source_dir))


def sector_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sector_yearly_trends(clean_tables(spark, source_dir))


def inventor_yearly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.inventor_yearly_activity(clean_tables(spark, source_dir))


def patent_type_yearly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.patent_type_yearly_counts(clean_tables(spark, source_dir))


def country_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_yoy_growth(clean_tables(spark, source_dir))


def company_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.company_yoy_growth(clean_tables(spark, source_dir))


def sector_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sector_yoy_growth(clean_tables(spark, source_dir))


def country_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_trend_forecast(clean_tables(spark, source_dir))


def company_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.company_trend_forecast(clean_tables(spark, source_dir))


def sector_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sector_trend_forecast(clean_tables(spark, source_dir))


def inventor_rankings_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.inventor_rankings_by_country(clean_tables(spark, source_dir))


def company_rankings_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.company_rankings_by_country(clean_tables(spark, source_dir))


def top_inventors_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_inventors_per_country(clean_tables(spark, source_dir))


def top_companies_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_companies_per_year(clean_tables(spark, source_dir))


def country_sector_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_sector_counts(clean_tables(spark, source_dir))


# ---------------------------------------------------------------- validation
def extract_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.missing_profile(clean_tables(spark, source_dir).extracts)


def grant_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    refused = validation.grant_type_violations(clean_tables(spark, source_dir).extracts)
    return warehouse.stored_rows(refused, new_run_dir(spark, "grant-type-violations"))


def link_key_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    refused = validation.link_key_rejects(clean_tables(spark, source_dir))
    return warehouse.stored_rows(refused, new_run_dir(spark, "link-key-rejects"))


def warehouse_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    refused = validation.warehouse_type_violations(clean_tables(spark, source_dir).extracts)
    return warehouse.stored_rows(refused, new_run_dir(spark, "warehouse-type-violations"))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.orphan_rows(clean_tables(spark, source_dir).extracts)


# ---------------------------------------------------------------- loading and layout
def etl_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six warehouse tables into a fresh folder; rows per table."""
    loaded = warehouse.load_warehouse(spark, source_dir, new_run_dir(spark, "warehouse"),
                                       clean=clean_tables(spark, source_dir))
    return loaded.table_counts(spark)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read from each extract and written to each table by a fresh load."""
    loaded = warehouse.load_warehouse(spark, source_dir, new_run_dir(spark, "warehouse"),
                                       clean=clean_tables(spark, source_dir))
    return loaded.stage_counts(spark)


def table_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.table_layout(spark, source_dir, new_run_dir(spark, "layout"))


def entity_lookup_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventors stored by country and city and companies by name, all rows read back."""
    stored = lookups.store_entities(spark, clean_tables(spark, source_dir), new_run_dir(spark, "lookups"))
    return lookups.entity_rows(stored)


def warehouse_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six tables in a database of their own, and every column with its statistics."""
    folder = new_run_dir(spark, "catalogue")
    return catalogue.build_catalogue(spark, source_dir, folder, folder.rsplit("/", 1)[-1].replace("-", "_"))


def materialize_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.materialize_results(spark, source_dir, new_run_dir(spark, "summaries"))


def export_clean_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.export_clean_csv(spark, source_dir, new_run_dir(spark, "clean-csv"))


# ---------------------------------------------------------------- reports
def summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.summary_report(clean_tables(spark, source_dir))


def export_report_csvs(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.export_report_csvs(spark, clean_tables(spark, source_dir), new_run_dir(spark, "reports"))


def export_report_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.export_report_json(spark, clean_tables(spark, source_dir), new_run_dir(spark, "reports"))


def report_charts(spark: SparkSession, source_dir: str, bars: int = 10) -> DataFrame:
    rates, milestones = (read_side_table(spark, source_dir, name) for name in ("growth_rates", "year_milestones"))
    return charts.export_charts(spark, clean_tables(spark, source_dir), rates, milestones,
                                new_run_dir(spark, "charts"), bars)


def sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector leaders: companies with at least 3 patents in a sector, ranked within it."""
    return run_sql(spark, clean_tables(spark, source_dir), SECTOR_LEADERS_SQL, {"min_patents": 3})


# ---------------------------------------------------------------- approximate
def approx_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_countries(clean_tables(spark, source_dir))


def approx_distinct_inventors_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_inventors_by_year(clean_tables(spark, source_dir))


def approx_top_inventors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_inventors(clean_tables(spark, source_dir))


def inventors_by_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct inventors of every span of grant years, from one stored sketch a year."""
    path = new_run_dir(spark, "inventor-sketches")
    approximate.store_inventor_sketches(clean_tables(spark, source_dir), path)
    return approximate.inventors_by_span(spark.read.parquet(path))


# ---------------------------------------------------------------- portfolio measures
def grant_pendency_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.grant_pendency_by_year(clean_tables(spark, source_dir))


def claims_by_type_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.claims_by_type_yearly(clean_tables(spark, source_dir))


def cpc_section_yearly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cpc_section_yearly_counts(clean_tables(spark, source_dir))


def inventor_team_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.inventor_team_sizes(clean_tables(spark, source_dir))


def new_inventors_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.new_inventors_by_year(clean_tables(spark, source_dir))


def company_sector_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.company_sector_counts(clean_tables(spark, source_dir))


def withdrawn_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.withdrawn_by_year(clean_tables(spark, source_dir))


def cpc_class_top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cpc_class_top_companies(clean_tables(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.forecast_backtest(clean_tables(spark, source_dir))


def missing_sector_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return sectors.missing_sector_prediction(clean_tables(spark, source_dir))


# ---------------------------------------------------------------- places and wording
def inventor_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.inventor_migration(clean_tables(spark, source_dir))


def country_collaboration(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.country_collaboration(clean_tables(spark, source_dir))


def city_innovation_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.city_innovation_map(clean_tables(spark, source_dir))


def topic_term_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return wording.topic_term_trends(clean_tables(spark, source_dir))


def company_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return wording.company_name_groups(clean_tables(spark, source_dir))


def inventor_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return identities.inventor_identities(clean_tables(spark, source_dir))
