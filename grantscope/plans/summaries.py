"""Stored patent counts that follow the warehouse from release to release.

A count is the number of distinct patents of an item: a year, inventor,
company, country or sector.  A release changes the items of few patents, so the
counts are brought up to date from those patents alone: what they added to the
old counts is taken off, and what they add now is put on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.plans.queries import FIRST_YEAR, LAST_YEAR, inventor_countries
from grantscope.plans.releases import TABLE_KEYS, Release, finished_releases
from grantscope.plans.tables import Tables
from grantscope.plans.warehouse import StoredTables
from grantscope.sources.storage import write_finished

COUNT_COLUMNS = "summary string, item string, patent_count bigint"


def patent_items(t: Tables) -> DataFrame:
    """Every patent with each item that it counts for, as (summary, item, patent_id)."""
    item = lambda df, summary, column: df.select(
        F.lit(summary).alias("summary"), F.col(column).cast("string").alias("item"), "patent_id").where("item IS NOT NULL")
    return reduce(DataFrame.unionByName, [
        item(t.patent_years.where(F.col("year").between(FIRST_YEAR, LAST_YEAR)), "year", "year"),
        item(t.patent_inventors, "inventor", "inventor_id"),
        item(t.patent_companies, "company", "company_id"),
        item(inventor_countries(t).distinct(), "country", "country"),
        item(t.patent_classifications, "sector", "wipo_sector"),
    ])


def count_patents(items: DataFrame) -> DataFrame:
    return items.groupBy("summary", "item").agg(F.count("*").alias("patent_count"))


def _touched_patents(spark: SparkSession, old: StoredTables, new: StoredTables) -> DataFrame:
    """Patents whose items may differ between two releases, by the changes stored with the newer one."""
    changes = lambda name: spark.read.parquet(f"{new.warehouse_dir}/_changes/{name}")
    patents = [changes(name).select("patent_id") for name, key in TABLE_KEYS.items() if "patent_id" in key]
    # An inventor who moved takes all their patents to another country.
    moved = changes("inventors").select("inventor_id")
    patents += [side.patent_inventors.join(moved, "inventor_id", "left_semi").select("patent_id") for side in (old, new)]
    return reduce(DataFrame.union, patents).distinct()


class _TouchedTables(StoredTables):
    """Stored tables with the rows of some patents alone, and all inventors and companies."""

    def __init__(self, stored: StoredTables, touched: DataFrame):
        super().__init__(stored.spark, stored.warehouse_dir)
        self.touched = touched

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return rows.join(self.touched, "patent_id", "left_semi") if "patent_id" in TABLE_KEYS[name] else rows


def updated_counts(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``stored`` counts without the items ``before`` and with those ``after``; items without patents vanish."""
    change = count_patents(before).withColumn("patent_count", -F.col("patent_count")).unionByName(count_patents(after))
    return (stored.unionByName(change).groupBy("summary", "item").agg(F.sum("patent_count").alias("patent_count"))
            .where("patent_count != 0"))


def stored_counts(spark: SparkSession, release: Release) -> DataFrame:
    """The counts kept with ``release``: summary, item and patent_count."""
    return spark.read.schema(COUNT_COLUMNS).parquet(f"{release.folder}/_summaries").select("summary", "item", "patent_count")


def refresh_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored counts up to the current release below ``root``; report old and new ones.

    The first release's counts are computed in full.  Every later release that
    has none yet gets them from its predecessor's and its stored changes, so
    running this again writes nothing.  Returns summary, item, old_count and
    new_count for every item of the last two releases; a first release has old
    counts of zero.
    """
    releases = finished_releases(spark, root)
    if not releases:
        raise ValueError(f"{root} holds no finished release")
    for earlier, release in zip([None, *releases], releases):
        path = f"{release.folder}/_summaries"
        if write_finished(spark, path):
            continue
        new = StoredTables(spark, release.folder)
        if earlier is None:
            counts = count_patents(patent_items(new))
        else:
            old = StoredTables(spark, earlier.folder)
            # Links are narrowed before they are joined and counted; the patents that narrow them are found once.
            _touched_patents(spark, old, new).write.mode("overwrite").parquet(f"{release.folder}/_changes/_touched")
            touched = spark.read.schema("patent_id string").parquet(f"{release.folder}/_changes/_touched")
            before, after = (patent_items(_TouchedTables(side, touched)) for side in (old, new))
            counts = updated_counts(stored_counts(spark, earlier), before, after)
        # One folder a summary; only a stopped run of this step leaves something to replace.
        counts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("summary").parquet(path)
    new = stored_counts(spark, releases[-1]).withColumnRenamed("patent_count", "new_count")
    old = (stored_counts(spark, releases[-2]) if len(releases) > 1 else spark.createDataFrame([], COUNT_COLUMNS))
    return (old.withColumnRenamed("patent_count", "old_count").join(new, ["summary", "item"], "full_outer")
            .select("summary", "item", F.coalesce("old_count", F.lit(0)).alias("old_count"),
                    F.coalesce("new_count", F.lit(0)).alias("new_count")))
