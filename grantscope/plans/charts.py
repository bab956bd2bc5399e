"""The data behind the report's charts: one row per mark, numbered in drawing order.

Every series is a bounded result (a top list, the sector taxonomy, one entry
per year), so numbering it over the whole result is cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.plans import analytics
from grantscope.plans import queries as q
from grantscope.plans.concurrent import run_all
from grantscope.plans.report import report_inputs
from grantscope.plans.tables import Tables
from grantscope.sources.text_files import read_csv, write_single_csv


def _series(df: DataFrame, name: str, label: str, value: str, *order: str) -> DataFrame:
    """The marks of one series; ``order`` gives the columns they are drawn by."""
    return df.select(
        F.lit(name).alias("series"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"))


def chart_marks(t: Tables, rates: DataFrame, milestones: DataFrame, bars: int = 10) -> dict[str, DataFrame]:
    """Marks (series, position, label, value) of each chart, by the chart's name.

    Yearly series run by year.  Bars of the top ``bars`` (5 to 20) inventors and
    companies, and of the countries' projections, run from the smallest value up,
    as a horizontal bar chart draws them.
    """
    yearly = q.yearly_trends(t)
    predicted = analytics.trend_forecast(t)
    projected = analytics.country_growth_projection(t, rates)
    charts = {
        "patent_trends_annotated": [
            _series(yearly, "patents", "year", "patent_count", "year"),
            _series(analytics.annotate_events(t, milestones), "events", "label", "patent_count", "year", "label")],
        "growth_rate": [_series(analytics.yoy_growth(t), "growth", "year", "growth_pct", "year")],
        "top_inventors": [
            _series(q.top_inventors_resorted(t, bars), "patents", "full_name", "patent_count", "bar_position")],
        "top_companies": [_series(q.top_n_resorted(t, bars), "patents", "name", "patent_count", "bar_position")],
        "country_share": [_series(analytics.country_slices(t), "patents", "country", "patent_count", "slice")],
        "tech_sectors": [
            _series(q.sector_ranking(t), "patents", "wipo_sector", "patent_count", "sector_rank", "wipo_sector")],
        "decade_comparison": [_series(analytics.decade_totals(t), "patents", "label", "patent_count", "decade")],
        "ml_forecast": [
            _series(yearly, "patents", "year", "patent_count", "year"),
            _series(predicted, "linear", "year", "linear", "year"),
            _series(predicted, "polynomial", "year", "polynomial", "year")],
        "country_growth_prediction": [
            _series(projected, "growth_rate", "country", "growth_rate", "growth_rate", "country"),
            _series(projected, "predicted_2030", "country", "predicted_2030", "predicted_2030", "country")],
    }
    return {chart: reduce(DataFrame.unionByName, series) for chart, series in charts.items()}


def export_charts(spark: SparkSession, t: Tables, rates: DataFrame, milestones: DataFrame, out_dir: str,
                  bars: int = 10) -> DataFrame:
    """Write each chart's marks as ``<chart>.csv`` in ``out_dir`` and return all files' rows, with ``chart``."""
    out_dir = out_dir.rstrip("/")
    marks = chart_marks(report_inputs(t), rates, milestones, bars)

    def write(chart: str) -> DataFrame:
        path = f"{out_dir}/{chart}.csv"
        write_single_csv(marks[chart].orderBy("series", "position"), path, f"{out_dir}/_staging-{chart}")
        return read_csv(spark, path, marks[chart].schema).select(F.lit(chart).alias("chart"), "*")

    return reduce(DataFrame.unionByName, run_all(spark, {c: (lambda c=c: write(c)) for c in marks}).values())
