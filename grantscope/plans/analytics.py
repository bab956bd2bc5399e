"""Derived analytics composed onto the query results.

These work on small, bounded results (26 yearly rows, a top-20 list, a few
sectors), so their ordered windows over the whole result are cheap; the
heavy lifting happened in the query that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import truncate_rounded
from grantscope.operators.growth import yoy_growth as add_growth
from grantscope.operators.trend import fit_trends, forecast
from grantscope.plans import queries as q
from grantscope.plans.tables import Tables

FORECAST_FIRST_YEAR = 2026
FORECAST_LAST_YEAR = 2030


def _share(value: str) -> F.Column:
    """100 * value / sum(value) over the whole (bounded) result; NULL for a zero sum."""
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return F.try_divide(F.lit(100.0) * F.col(value), total.cast("double"))


# ----------------------------------------------------------------- yearly series
def yoy_growth(t: Tables) -> DataFrame:
    """Yearly counts with growth over the previous year present."""
    trends = q.yearly_trends(t).select("year", "patent_count")
    return add_growth(trends, []).orderBy("year")


def decade_totals(t: Tables) -> DataFrame:
    """Patents per decade, labelled like ``2010s``; the last decade may be partial."""
    return totals_by_decade(q.yearly_trends(t))


def totals_by_decade(trends: DataFrame) -> DataFrame:
    """Sum a ``(year, patent_count)`` series by labelled decade."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        trends.groupBy(decade.alias("decade"))
        .agg(F.sum("patent_count").cast("long").alias("patent_count"))
        .select("decade", F.concat(F.col("decade").cast("string"), F.lit("s")).alias("label"), "patent_count")
        .orderBy("decade")
    )


def five_year_snapshots(t: Tables, step: int = 5) -> DataFrame:
    """The single-year counts of years divisible by ``step``."""
    return q.yearly_trends(t).where(F.pmod(F.col("year"), F.lit(step)) == 0).select("year", "patent_count")


def annotate_events(t: Tables, milestones: DataFrame) -> DataFrame:
    """Labelled milestone years paired with that year's count; years without data skipped."""
    m = milestones.select(F.col("year").cast("int").alias("year"), F.col("label").cast("string").alias("label"))
    return (
        m.join(q.yearly_trends(t).select("year", "patent_count"), "year")
        .select("year", "label", "patent_count")
        .orderBy("year", "label")
    )


# ----------------------------------------------------------------- slices and mixes
def country_slices(t: Tables, slices: int = 5, limit: int = 20) -> DataFrame:
    """The first ``slices`` top countries and ``Others`` for the rest of the top ``limit``, numbered by ``slice``.

    ``Others`` is always present (0 when there is nothing to fold in).
    """
    top = q.top_countries(t, limit).select("country", "patent_count")
    ranked = top.withColumn(
        "slice", F.row_number().over(Window.orderBy(F.col("patent_count").desc(), F.col("country")))
    )
    head = ranked.where(F.col("slice") <= slices).select("slice", "country", "patent_count")
    rest = ranked.where(F.col("slice") > slices).agg(
        F.lit(slices + 1).alias("slice"), F.lit("Others").alias("country"),
        F.coalesce(F.sum("patent_count"), F.lit(0)).cast("long").alias("patent_count"),
    )
    return head.unionByName(rest)


def top_with_others(t: Tables, slices: int = 5, limit: int = 20) -> DataFrame:
    """The slices of :func:`country_slices` with their percentages, of the sum over these rows and not of all patents."""
    return country_slices(t, slices, limit).withColumn("slice_pct", _share("patent_count")).orderBy("slice").drop("slice")


def inventor_nationality_mix(t: Tables, limit: int = 20) -> DataFrame:
    """How the top inventors split by (non-NULL) country."""
    top = q.top_inventors(t, limit).where(F.col("country").isNotNull())
    counts = top.groupBy("country").agg(F.count(F.lit(1)).alias("inventor_count"))
    return counts.select("country", "inventor_count", _share("inventor_count").alias("pct")).orderBy(
        F.col("inventor_count").desc(), "country"
    )


def company_country_mix(t: Tables, limit: int = 20) -> DataFrame:
    """How the top companies split by (non-NULL) country: count, patent sum and share."""
    top = q.top_companies(t, limit).where(F.col("country").isNotNull())
    counts = top.groupBy("country").agg(
        F.count(F.lit(1)).alias("company_count"), F.sum("patent_count").cast("long").alias("patent_sum")
    )
    return counts.select(
        "country", "company_count", "patent_sum", _share("patent_sum").alias("share_pct")
    ).orderBy(F.col("patent_sum").desc(), "country")


def sector_shares(t: Tables) -> DataFrame:
    """Each sector's percentage of the patents that have a sector."""
    return q.sector_ranking(t).withColumn("share_pct", _share("patent_count")).orderBy(
        "sector_rank", "wipo_sector"
    )


def country_growth_projection(t: Tables, rates: DataFrame, periods: int = 5, limit: int = 20) -> DataFrame:
    """What-if: each top country's count compounded ``periods`` years at a supplied rate.

    Countries without a rate are dropped.  The rates are an input, not a
    fitted model.
    """
    return project_growth(q.top_countries(t, limit).select("country", "patent_count"), rates, periods)


def project_growth(counts: DataFrame, rates: DataFrame, periods: int = 5) -> DataFrame:
    """``patent_count * (1 + growth_rate/100)^periods`` per country with a rate, truncated."""
    r = rates.select(F.col("country").cast("string"), F.col("growth_rate").cast("double"))
    projected = F.col("patent_count") * F.pow(F.lit(1.0) + F.col("growth_rate") / 100.0, F.lit(float(periods)))
    return (
        counts.join(r, "country")
        .select("country", "patent_count", "growth_rate", truncate_rounded(projected).alias("predicted_2030"))
        .orderBy(F.col("patent_count").desc(), "country")
    )


def headline_kpis(t: Tables) -> DataFrame:
    """One row: entity totals, the top inventor and the top country with its share."""
    totals = (
        t.kept_patent_ids.agg(F.count(F.lit(1)).alias("total_patents"))
        .crossJoin(t.inventors.agg(F.count(F.lit(1)).alias("total_inventors")))
        .crossJoin(t.companies.agg(F.count(F.lit(1)).alias("total_companies")))
    )
    top_inv = q.top_inventors(t, 1).agg(
        F.first("full_name").alias("top_inventor_name"), F.first("patent_count").alias("top_inventor_patents")
    )
    top_cty = q.top_countries(t, 1).agg(
        F.first("country").alias("top_country"), F.first("share_pct").alias("top_country_share_pct")
    )
    return totals.crossJoin(top_inv).crossJoin(top_cty)


# ----------------------------------------------------------------- trend models
def linear_trend_fit(t: Tables) -> DataFrame:
    """Least-squares line of yearly count on year, with in-sample R^2."""
    fit = fit_trends(q.yearly_trends(t))
    return fit.select("slope", "intercept", F.col("linear_r2").alias("r2"), "n_years")


def quadratic_trend_fit(t: Tables) -> DataFrame:
    """Degree-2 least squares on the centred year, with in-sample R^2."""
    fit = fit_trends(q.yearly_trends(t))
    return fit.select("mean_year", "c0", "c1", "c2", F.col("polynomial_r2").alias("r2"))


def trend_forecast(t: Tables, first_year: int = FORECAST_FIRST_YEAR, last_year: int = FORECAST_LAST_YEAR) -> DataFrame:
    """Both models' truncated predictions for each forecast year."""
    fc = forecast(fit_trends(q.yearly_trends(t)), [], first_year, last_year)
    return fc.select("year", "linear", "polynomial").orderBy("year")
