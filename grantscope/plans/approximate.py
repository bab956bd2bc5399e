"""Approximate versions of the rankings, for inputs where exact distinct counts cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import percent_half_up
from grantscope.operators.ranking import top_k
from grantscope.operators.sketches import approx_distinct, heavy_hitters
from grantscope.plans import queries as q
from grantscope.plans.tables import Tables

# Relative standard deviation of the distinct-count sketches; the bounds
# promised below are four standard deviations or more.
COUNTRY_RSD = 0.005
YEAR_RSD = 0.01


def approx_top_countries(t: Tables, limit: int = 20) -> DataFrame:
    """Top inventor countries by estimated distinct patents, with the estimate's share of all patents."""
    estimates = q.inventor_countries(t).groupBy("country").agg(
        approx_distinct("patent_id", COUNTRY_RSD).alias("patent_count")
    )
    total = t.kept_patent_ids.agg(F.count(F.lit(1)).alias("_total"))
    return top_k(estimates, "patent_count", limit, ["country"]).crossJoin(total).select(
        "country", "patent_count", percent_half_up(F.col("patent_count"), F.col("_total")).alias("share_pct")
    )


def approx_distinct_inventors_by_year(t: Tables) -> DataFrame:
    """Estimated distinct inventors linked to patents of each grant year (0 when none)."""
    years = t.patent_years.select("year").distinct()
    estimates = (
        t.patent_inventors.select("patent_id", "inventor_id")
        .join(t.patent_years.select("patent_id", "year"), "patent_id")
        .groupBy("year")
        .agg(approx_distinct("inventor_id", YEAR_RSD).alias("inventors"))
    )
    return years.join(estimates, "year", "left").select(
        "year", F.coalesce(F.col("inventors"), F.lit(0)).cast("long").alias("inventors")
    )


def approx_top_inventors(t: Tables, limit: int = 20) -> DataFrame:
    """Inventors with the most links, found from summaries of frequent ids instead of exact counts."""
    top = heavy_hitters(t.patent_inventors.select("inventor_id"), "inventor_id", limit)
    return top.join(t.inventors_among(top.select("inventor_id")), "inventor_id").select(
        "inventor_id", "full_name", "country", F.col("estimate").alias("patent_count")
    )


# 2^14 registers: a relative standard error of about 0.8%.
SKETCH_SIZE = 14


def store_inventor_sketches(t: Tables, path: str) -> None:
    """Store one sketch of the linked inventors of each grant year in the new folder ``path``."""
    linked = t.patent_inventors.join(t.patent_years.select("patent_id", "year"), "patent_id")
    (linked.groupBy("year").agg(F.hll_sketch_agg("inventor_id", SKETCH_SIZE).alias("inventors"))
     .coalesce(1).write.mode("errorifexists").parquet(path))


def distinct_inventors_between(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated distinct inventors of each span of years (first_year, last_year), from stored sketches alone."""
    within = F.col("year").between(F.col("first_year"), F.col("last_year"))
    return (spans.join(sketches, within, "left").groupBy("first_year", "last_year")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("inventors")), F.lit(0)).alias("inventors")))


def inventors_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct inventors of every span between two years that have patents."""
    first, last = (sketches.select(F.col("year").alias(name)) for name in ("first_year", "last_year"))
    return distinct_inventors_between(sketches, first.join(last, F.col("first_year") <= F.col("last_year")))
