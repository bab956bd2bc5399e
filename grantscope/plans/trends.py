"""Per-group series, growth, forecasts and rankings: countries, companies, sectors, inventors.

Each per-group job handles every group at once.  The yearly series of one
group is at most one row per year, so per-group windows and fits stay small
however skewed the underlying patents are; the skew is absorbed earlier by
map-side aggregation of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.growth import yoy_growth
from grantscope.operators.ranking import competition_rank, competition_ranks, top_k_per_group
from grantscope.operators.trend import fit_trends, forecast
from grantscope.plans import queries as q
from grantscope.plans.tables import Tables


# ------------------------------------------------------------------ yearly series
def country_yearly_trends(t: Tables) -> DataFrame:
    """Distinct patents per inventor country and grant year."""
    years = t.patent_years.select("patent_id", "year")
    return (
        q.inventor_countries(t)
        .join(years, "patent_id")
        .groupBy("country", "year")
        .agg(F.count_distinct("patent_id").alias("patent_count"))
    )


def company_yearly_trends(t: Tables) -> DataFrame:
    """Patents per company and grant year (links are distinct per patent)."""
    years = t.patent_years.select("patent_id", "year")
    return (
        t.patent_companies.select("patent_id", "company_id")
        .join(years, "patent_id")
        .groupBy("company_id", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def sector_yearly_trends(t: Tables) -> DataFrame:
    """Classified patents per non-NULL sector and grant year."""
    years = t.patent_years.select("patent_id", "year")
    return (
        t.patent_classifications.where(F.col("wipo_sector").isNotNull())
        .select("patent_id", "wipo_sector")
        .join(years, "patent_id")
        .groupBy("wipo_sector", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def inventor_yearly_activity(t: Tables) -> DataFrame:
    """Patents per inventor and grant year, with the inventor's stored name."""
    years = t.patent_years.select("patent_id", "year")
    counts = (
        t.patent_inventors.select("patent_id", "inventor_id")
        .join(years, "patent_id")
        .groupBy("inventor_id", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    return counts.join(t.inventors.select("inventor_id", "full_name"), "inventor_id").select(
        "inventor_id", "full_name", "year", "patent_count"
    )


def patent_type_yearly_counts(t: Tables) -> DataFrame:
    """Patents per grant year and non-NULL patent type."""
    return (
        t.patent_years.where(F.col("year").between(q.FIRST_YEAR, q.LAST_YEAR) & F.col("patent_type").isNotNull())
        .groupBy("year", "patent_type")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


# ------------------------------------------------------------------ growth
def _growth(series: DataFrame, key: str) -> DataFrame:
    return yoy_growth(series, [key]).select(key, "year", "patent_count", "growth_pct", "trend")


def country_yoy_growth(t: Tables) -> DataFrame:
    return _growth(country_yearly_trends(t), "country")


def company_yoy_growth(t: Tables) -> DataFrame:
    return _growth(company_yearly_trends(t), "company_id")


def sector_yoy_growth(t: Tables) -> DataFrame:
    return _growth(sector_yearly_trends(t), "wipo_sector")


# ------------------------------------------------------------------ forecasts
def _forecast(series: DataFrame, key: str) -> DataFrame:
    fc = forecast(fit_trends(series, [key]), [key])
    return fc.select(key, "year", "linear", "polynomial", "linear_r2", "polynomial_r2")


def country_trend_forecast(t: Tables) -> DataFrame:
    return _forecast(country_yearly_trends(t), "country")


def company_trend_forecast(t: Tables) -> DataFrame:
    return _forecast(company_yearly_trends(t), "company_id")


def sector_trend_forecast(t: Tables) -> DataFrame:
    return _forecast(sector_yearly_trends(t), "wipo_sector")


def forecast_backtest(t: Tables, years_ahead: int = 5) -> DataFrame:
    """How far both trend models were off in years that have already happened, worldwide and per country.

    Every year of a series with two earlier ones serves as a cutoff: the models
    are fitted up to it and predict the ``years_ahead`` calendar years after it,
    as far as the series has them.  Returns the mean error in percent of the
    true count per ``country`` (null for all patents) and distance.
    """
    world = q.yearly_trends(t).select(F.lit("").alias("series"), "year", "patent_count")
    countries = country_yearly_trends(t).select(F.col("country").alias("series"), "year", "patent_count")
    # A series is one short array, at most a point a year.
    series = world.unionByName(countries).groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("year", "patent_count"))).alias("points"))
    cutoffs = (series.select("series", "points", F.posexplode("points").alias("place", "last")).where("place >= 2")
               .select("series", F.col("last.year").alias("cutoff"), "place", "points"))
    known = cutoffs.select("series", "cutoff", F.inline(F.slice("points", 1, F.col("place") + 1)))
    ahead = F.col("year") - F.col("cutoff")
    actual = cutoffs.select("series", "cutoff", F.inline("points")).where(ahead.between(1, years_ahead))
    fits = fit_trends(known, ["series", "cutoff"])
    predicted = forecast(fits, ["series", "cutoff"], F.col("cutoff") + 1, F.col("cutoff") + years_ahead)
    error = lambda model: F.avg(F.lit(100.0) * F.abs(F.col(model) - F.col("patent_count")) / F.col("patent_count"))
    return (predicted.join(actual, ["series", "cutoff", "year"])
            .groupBy(F.nullif("series", F.lit("")).alias("country"), ahead.cast("int").alias("years_ahead"))
            .agg(F.count("*").alias("predictions"), error("linear").alias("linear_error_pct"),
                 error("polynomial").alias("polynomial_error_pct")))


# ------------------------------------------------------------------ rankings
def inventor_rankings_by_country(t: Tables) -> DataFrame:
    """Every inventor ranked within its country (NULL is one group) and overall."""
    counts = q.inventor_patent_counts(t)
    ranked = competition_ranks(counts, "patent_count", {"country_rank": ["country"], "global_rank": []})
    return ranked.select("inventor_id", "full_name", "country", "patent_count", "global_rank", "country_rank")


def company_rankings_by_country(t: Tables) -> DataFrame:
    """Every company ranked within its country (NULL is one group)."""
    ranked = competition_rank(q.company_patent_counts(t), "patent_count", "country_rank", ["country"])
    return ranked.select("company_id", "name", "country", "patent_count", "country_rank")


def top_inventors_per_country(t: Tables, limit: int = 20) -> DataFrame:
    """The ``limit`` inventors with most patents in each inventor country."""
    counts = q.inventor_patent_counts(t).where(F.col("country").isNotNull() & (F.col("country") != ""))
    top = top_k_per_group(counts, ["country"], "patent_count", limit, ["inventor_id"])
    return top.select(
        "country", F.col("position").cast("int"), "inventor_id", "full_name", "patent_count"
    )


def top_companies_per_year(t: Tables, limit: int = 20) -> DataFrame:
    """The ``limit`` companies with most patents in each grant year."""
    top = top_k_per_group(company_yearly_trends(t), ["year"], "patent_count", limit, ["company_id"])
    return top.join(t.companies.select("company_id", "name"), "company_id").select(
        "year", F.col("position").cast("int"), "company_id", "name", "patent_count"
    )


def country_sector_counts(t: Tables) -> DataFrame:
    """Distinct patents per inventor country and sector, with the sector's share of the country."""
    sectors = t.patent_classifications.where(F.col("wipo_sector").isNotNull()).select("patent_id", "wipo_sector")
    counts = (
        q.inventor_countries(t)
        .join(sectors, "patent_id")
        .groupBy("country", "wipo_sector")
        .agg(F.count_distinct("patent_id").alias("patent_count"))
    )
    country_total = F.sum("patent_count").over(Window.partitionBy("country"))
    return counts.select(
        "country", "wipo_sector", "patent_count",
        (F.lit(100.0) * F.col("patent_count") / country_total.cast("double")).alias("country_share_pct"),
    )


# ------------------------------------------------------------------ portfolio measures
PENDENCY_ACCURACY = 10_000


def grant_pendency_by_year(t: Tables) -> DataFrame:
    """Days from filing to grant per grant year: patents with a filing date, mean and median.

    The median is ``percentile_approx`` with a bounded sketch per year, so a
    year holding a large share of patents never gathers its values in one
    task; its rank error is at most 1/``PENDENCY_ACCURACY`` of the year's count.
    """
    days = t.patents.where(F.col("filing_date").isNotNull()).select(
        "year", F.datediff("grant_date", "filing_date").alias("days"))
    return days.groupBy("year").agg(
        F.count(F.lit(1)).alias("patents_with_filing"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, PENDENCY_ACCURACY).cast("int").alias("median_days"),
    )


def claims_by_type_yearly(t: Tables) -> DataFrame:
    """Per grant year and patent type: patents, patents with a claim count, total and mean claims."""
    return (
        t.patent_core.where(F.col("patent_type").isNotNull())
        .groupBy("year", "patent_type")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.count("num_claims").alias("patents_with_claims"),
            F.sum("num_claims").cast("long").alias("total_claims"),
            F.avg("num_claims").alias("mean_claims"),
        )
    )


def cpc_section_yearly_counts(t: Tables) -> DataFrame:
    """Classified patents per CPC section of their first inventional entry and grant year."""
    years = t.patent_years.select("patent_id", "year")
    return (
        t.patent_classifications.select("patent_id", "cpc_section")
        .join(years, "patent_id")
        .groupBy("cpc_section", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def inventor_team_sizes(t: Tables) -> DataFrame:
    """Patents per grant year and team size (linked inventors; 0 for patents with none)."""
    sizes = t.patent_inventors.groupBy("patent_id").agg(F.count(F.lit(1)).alias("team_size"))
    per_patent = t.patent_years.select("patent_id", "year").join(sizes, "patent_id", "left")
    return per_patent.groupBy("year", F.coalesce(F.col("team_size"), F.lit(0)).cast("int").alias("team_size")).agg(
        F.count(F.lit(1)).alias("patent_count"))


def new_inventors_by_year(t: Tables) -> DataFrame:
    """Per grant year: inventors active that year and those whose first patent falls in it."""
    linked = t.patent_inventors.select("patent_id", "inventor_id").join(
        t.patent_years.select("patent_id", "year"), "patent_id")
    active = linked.groupBy("year").agg(F.count_distinct("inventor_id").alias("active_inventors"))
    first = linked.groupBy("inventor_id").agg(F.min("year").alias("year")).groupBy("year").agg(
        F.count(F.lit(1)).alias("new_inventors"))
    return active.join(first, "year", "left").select(
        "year", F.coalesce(F.col("new_inventors"), F.lit(0)).cast("long").alias("new_inventors"),
        "active_inventors")


def company_sector_counts(t: Tables) -> DataFrame:
    """Patents per company and technology sector: each company's technology profile."""
    sectors = t.patent_classifications.where(F.col("wipo_sector").isNotNull()).select("patent_id", "wipo_sector")
    return (
        t.patent_companies.select("patent_id", "company_id")
        .join(sectors, "patent_id")
        .groupBy("company_id", "wipo_sector")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def withdrawn_by_year(t: Tables) -> DataFrame:
    """Per grant year: patents, withdrawn patents and the withdrawn percentage."""
    counts = t.patent_core.groupBy("year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.count_if(F.col("withdrawn") == 1).alias("withdrawn"),
    )
    return counts.select("year", "patents", "withdrawn",
                         (F.lit(100.0) * F.col("withdrawn") / F.col("patents")).alias("withdrawn_pct"))


def cpc_class_top_companies(t: Tables, limit: int = 20) -> DataFrame:
    """The ``limit`` companies with most classified patents in each CPC class (technology landscape)."""
    classes = t.patent_classifications.where(F.col("cpc_class").isNotNull()).select("patent_id", "cpc_class")
    counts = (
        t.patent_companies.select("patent_id", "company_id")
        .join(classes, "patent_id")
        .groupBy("cpc_class", "company_id")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    top = top_k_per_group(counts, ["cpc_class"], "patent_count", limit, ["company_id"])
    return top.join(t.companies.select("company_id", "name"), "company_id").select(
        "cpc_class", F.col("position").cast("int"), "company_id", "name", "patent_count")
