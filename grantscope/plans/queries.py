"""Analytical queries over the warehouse tables.

Every function takes a tables object (:class:`grantscope.plans.cleaning.CleanTables`
built from raw extracts, or :class:`grantscope.plans.warehouse.StoredTables`
read from a loaded warehouse) and returns a lazy DataFrame.  Counts are
aggregated on the link tables before they meet the entity tables: each
entity id is unique, so aggregating first gives the same answer with one
row per entity instead of one per link crossing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import percent_half_up
from grantscope.operators.ranking import top_k, with_position
from grantscope.plans.tables import Tables

FIRST_YEAR = 2000
LAST_YEAR = 2025


# ----------------------------------------------------------------- inventors
def inventor_patent_counts(t: Tables) -> DataFrame:
    """Every linked inventor with its number of links (distinct patents)."""
    counts = t.patent_inventors.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("patent_count"))
    return counts.join(t.inventors.select("inventor_id", "full_name", "country"), "inventor_id").select(
        "inventor_id", "full_name", "country", "patent_count"
    )


def top_inventors(t: Tables, limit: int = 20, min_count: int = 0) -> DataFrame:
    """The ``limit`` inventors with the most patents, above ``min_count``; ties to the smaller id.

    Links are counted first, so only the inventors that make the cut are looked up.
    """
    counts = t.patent_inventors.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("patent_count"))
    top = top_k(counts.where(F.col("patent_count") > min_count), "patent_count", limit, ["inventor_id"])
    named = top.join(t.inventors_among(top.select("inventor_id")), "inventor_id")
    return top_k(named.select("inventor_id", "full_name", "country", "patent_count"), "patent_count", limit,
                 ["inventor_id"])


def ranked_inventors(t: Tables, min_count: int = 5, limit: int = 50) -> DataFrame:
    """Inventors above ``min_count`` patents with global, dense and in-country ranks.

    The first ``limit`` candidates are cut before ranking: a candidate's ranks
    depend only on candidates with a larger count, and every one of those is
    inside the cut, so the ranks are the ones over all candidates while the
    windows see only ``limit`` rows.
    """
    cut = top_inventors(t, limit, min_count)
    by_count = F.col("patent_count").desc()
    ranked = cut.select(
        "inventor_id",
        "full_name",
        "country",
        "patent_count",
        F.rank().over(Window.orderBy(by_count)).cast("long").alias("global_rank"),
        F.dense_rank().over(Window.orderBy(by_count)).cast("long").alias("dense_rank_position"),
        F.rank().over(Window.partitionBy("country").orderBy(by_count)).cast("long").alias("country_rank"),
    )
    return ranked.orderBy("global_rank", "inventor_id").drop("inventor_id")


def rankings_by_country(t: Tables, country: str = "All") -> DataFrame:
    """The ranked inventors of one country (after the cut); ``All`` keeps all."""
    ranked = ranked_inventors(t)
    return ranked if country == "All" else ranked.where(F.col("country") == F.lit(country))


def country_filter_choices(t: Tables) -> DataFrame:
    """``All`` at position 1, then each country of the ranked inventors in text order."""
    countries = ranked_inventors(t).where(F.col("country").isNotNull()).select("country").distinct()
    numbered = countries.select(
        "country", (F.row_number().over(Window.orderBy("country")) + 1).cast("int").alias("position")
    )
    first = t.kept_patent_ids.sparkSession.createDataFrame([("All", 1)], "country string, position int")
    return first.unionByName(numbered).orderBy("position")


# ----------------------------------------------------------------- companies
def company_patent_counts(t: Tables) -> DataFrame:
    """Every linked company with its number of links, by id (never by name)."""
    counts = t.patent_companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("patent_count"))
    return counts.join(t.companies.select("company_id", "name", "country"), "company_id").select(
        "company_id", "name", "country", "patent_count"
    )


def top_companies(t: Tables, limit: int = 20) -> DataFrame:
    """The ``limit`` companies owning the most patents; ties to the smaller id."""
    counts = t.patent_companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("patent_count"))
    top = top_k(counts, "patent_count", limit, ["company_id"])
    named = top.join(t.companies_among(top.select("company_id")), "company_id")
    return top_k(named.select("company_id", "name", "country", "patent_count"), "patent_count", limit, ["company_id"])


def _as_bars(top: DataFrame, key: str) -> DataFrame:
    numbered = with_position(top, "patent_count", [key], "bar_position", ascending=True)
    return numbered.orderBy("bar_position")


def _check_bars(n: int) -> None:
    if not 5 <= n <= 20:
        raise ValueError("n must be between 5 and 20")


def top_n_resorted(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` (5 to 20) top companies numbered in ascending order for a bar chart."""
    _check_bars(n)
    return _as_bars(top_companies(t, n).select("company_id", "name", "patent_count"), "company_id")


def top_inventors_resorted(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` (5 to 20) top inventors numbered in ascending order for a bar chart."""
    _check_bars(n)
    return _as_bars(top_inventors(t, n).select("inventor_id", "full_name", "patent_count"), "inventor_id")


# ----------------------------------------------------------------- countries
def inventor_countries(t: Tables) -> DataFrame:
    """``(patent_id, country)`` pairs through stored inventor countries; blank excluded."""
    inv = t.inventors.select("inventor_id", "country").where(
        F.col("country").isNotNull() & (F.col("country") != "")
    )
    return t.patent_inventors.select("patent_id", "inventor_id").join(inv, "inventor_id").select(
        "patent_id", "country"
    )


def country_patent_counts(t: Tables) -> DataFrame:
    """Distinct patents per inventor country (a patent counts once per country)."""
    return inventor_countries(t).groupBy("country").agg(F.count_distinct("patent_id").alias("patent_count"))


def top_countries(t: Tables, limit: int = 20) -> DataFrame:
    """The ``limit`` countries with most patents and their exact share of all patents."""
    total = t.kept_patent_ids.agg(F.count(F.lit(1)).alias("_total"))
    top = top_k(country_patent_counts(t), "patent_count", limit, ["country"])
    return top.crossJoin(total).select(
        "country", "patent_count", percent_half_up(F.col("patent_count"), F.col("_total")).alias("share_pct")
    ).orderBy(F.col("patent_count").desc(), "country")


# ------------------------------------------------------------------- years
def yearly_trends(t: Tables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Patents per grant year and the number of distinct patent types in it."""
    return (
        t.patent_years.where(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patent_count"), F.count_distinct("patent_type").alias("patent_types"))
        .orderBy("year")
    )


# ------------------------------------------------------------------- leads
def patents_with_leads(t: Tables) -> DataFrame:
    """Each patent with its position-0 inventor and position-0 company.

    Both links are required; a patent with two leads of a kind gives one row
    per combination.
    """
    inv = t.inventors.select(
        "inventor_id", F.col("full_name").alias("inventor_name"), F.col("country").alias("inventor_country")
    )
    co = t.companies.select(
        "company_id", F.col("name").alias("company_name"), F.col("country").alias("company_country")
    )
    lead_inv = t.patent_inventors.where(F.col("inventor_sequence") == 0).select("patent_id", "inventor_id").join(
        inv, "inventor_id"
    )
    lead_co = t.patent_companies.where(F.col("assignee_sequence") == 0).select("patent_id", "company_id").join(
        co, "company_id"
    )
    return (
        t.patent_core.select("patent_id", "title", "year")
        .join(lead_inv, "patent_id")
        .join(lead_co, "patent_id")
        .select("patent_id", "title", "year", "inventor_name", "inventor_country", "company_name",
                "company_country")
    )


# ----------------------------------------------------------------- sectors
def sector_counts(t: Tables) -> DataFrame:
    """Classified patents per non-NULL technology sector."""
    return (
        t.patent_classifications.where(F.col("wipo_sector").isNotNull())
        .groupBy("wipo_sector")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def sector_ranking(t: Tables) -> DataFrame:
    """Sectors ranked by patent count (equal counts share a rank).

    The sector taxonomy is small and fixed, so one ordered window over the
    per-sector counts is bounded.
    """
    counts = sector_counts(t)
    return counts.select(
        "wipo_sector",
        "patent_count",
        F.rank().over(Window.orderBy(F.col("patent_count").desc())).cast("long").alias("sector_rank"),
    ).orderBy("sector_rank", "wipo_sector")
