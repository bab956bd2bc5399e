"""Where inventors work: moves between countries, joint patents of countries, and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.plans.cleaning import CleanTables
from grantscope.plans.queries import inventor_countries
from grantscope.plans.tables import Tables


def inventor_migration(t: CleanTables) -> DataFrame:
    """Inventors who changed country, per origin, destination and year of arrival.

    An inventor's country in a year is the one on most of that year's patents
    (ties to the smaller text), taken from every mention and not only the
    first.  Years without a known country are skipped.
    """
    places = t.locations.where(F.col("country").isNotNull()).select("location_id", "country")
    seen = (t.counted_inventor_mentions.select("inventor_id", "patent_id", "location_id")
            .join(places, "location_id").join(t.patent_years.select("patent_id", "year"), "patent_id")
            .select("inventor_id", "year", "country", "patent_id").distinct())
    counted = seen.groupBy("inventor_id", "year", "country").agg(F.count(F.lit(1)).alias("patents"))
    yearly = counted.groupBy("inventor_id", "year").agg(
        F.min(F.struct(-F.col("patents"), F.col("country")))["country"].alias("to_country"))
    before = F.lag("to_country").over(Window.partitionBy("inventor_id").orderBy("year"))
    moves = yearly.withColumn("from_country", before).where(F.col("from_country") != F.col("to_country"))
    return moves.groupBy("from_country", "to_country", "year").agg(F.count(F.lit(1)).alias("inventor_count"))


def country_collaboration(t: Tables) -> DataFrame:
    """Patents per year that inventors of two countries share, for every pair of countries.

    Patents are first counted by their whole set of countries, so pairs are
    formed once per set and year instead of once per patent.
    """
    sets = (inventor_countries(t).groupBy("patent_id").agg(F.sort_array(F.collect_set("country")).alias("countries"))
            .where(F.size("countries") > 1).join(t.patent_years.select("patent_id", "year"), "patent_id")
            .groupBy("countries", "year").agg(F.count(F.lit(1)).alias("patents")))
    pairs = F.flatten(F.transform("countries", lambda a: F.transform(
        F.filter("countries", lambda b: b > a), lambda b: F.struct(a.alias("country_a"), b.alias("country_b")))))
    return (sets.select(F.explode(pairs).alias("pair"), "year", "patents")
            .groupBy("pair.country_a", "pair.country_b", "year").agg(F.sum("patents").alias("patent_count")))


def city_innovation_map(t: Tables) -> DataFrame:
    """Patents, inventors and mean coordinates of every city that inventors are stored with.

    Cities are told apart by country, state (which may be unknown) and name.
    """
    city = ["country", "state", "city"]
    located = t.inventors.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    people = located.groupBy(*city).agg(
        F.count(F.lit(1)).alias("inventor_count"), F.avg(F.col("latitude").cast("double")).alias("latitude"),
        F.avg(F.col("longitude").cast("double")).alias("longitude"))
    patents = (t.patent_inventors.select("patent_id", "inventor_id").join(located.select("inventor_id", *city), "inventor_id")
               .groupBy(*city).agg(F.count_distinct("patent_id").alias("patent_count")))
    # Grouping treats an unknown state as a value of its own, which a join would not.
    both = people.unionByName(patents, allowMissingColumns=True)
    measures = ("patent_count", "inventor_count", "latitude", "longitude")
    return both.groupBy(*city).agg(*[F.max(m).alias(m) for m in measures])
