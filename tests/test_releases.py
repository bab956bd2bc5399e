"""Refreshing a warehouse, and the counts kept with it, from newer releases."""

import pytest
from pyspark.sql import functions as F

from grantscope.plans import queries, releases
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.releases import TABLE_KEYS, current_tables, finished_releases, refresh_warehouse, row_changes
from grantscope.plans.summaries import refresh_summaries, stored_counts
from grantscope.schemas import EXTRACT_NAMES
from grantscope.sources.extracts import Extracts


def test_row_changes_compare_nulls_and_exact_text(spark):
    schema = "id string, part int, text string, n int"
    old = spark.createDataFrame([("a", 1, "x", None), ("a", 2, "x", 1), ("b", 1, None, 1), ("c", 1, "t", 1), ("e", 1, "", 1)], schema)
    new = spark.createDataFrame([("a", 1, "x", None), ("a", 2, "X", 1), ("b", 1, None, 1), ("d", 1, "t", 1), ("e", 1, None, 1)], schema)
    assert {tuple(r) for r in row_changes(old, new, ["id", "part"]).collect()} == {
        ("a", 1, "unchanged"), ("a", 2, "changed"), ("b", 1, "unchanged"), ("c", 1, "removed"), ("d", 1, "added"),
        ("e", 1, "changed")}


@pytest.fixture(scope="module")
def release_dirs(spark, data_root, tmp_path_factory):
    """Three releases made up from one drop, each without a tenth of the lines."""
    folder = tmp_path_factory.mktemp("releases")
    for missing in range(3):
        for name in EXTRACT_NAMES:
            lines = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
            lines.where(f"line_no % 10 != {missing}").coalesce(1).write.parquet(f"{folder}/{missing}/{name}.parquet")
    return [f"{folder}/{missing}" for missing in range(3)]


def fresh_counts(tables):
    """Patents per item by the queries that define each count."""
    found = {("year", str(r.year)): r.patent_count for r in queries.yearly_trends(tables).collect()}
    for summary, key, counts in (("inventor", "inventor_id", queries.inventor_patent_counts(tables)),
                                 ("company", "company_id", queries.company_patent_counts(tables)),
                                 ("country", "country", queries.country_patent_counts(tables)),
                                 ("sector", "wipo_sector", queries.sector_counts(tables))):
        found |= {(summary, r[key]): r.patent_count for r in counts.collect()}
    return found


def test_a_stopped_refresh_leaves_nothing_to_the_next_release(spark, release_dirs, scratch, monkeypatch):
    refresh_warehouse(spark, release_dirs[0], scratch)
    before = refresh_summaries(spark, scratch)
    assert {r.old_count for r in before.collect()} == {0}
    with monkeypatch.context() as stopped:
        stopped.setattr(releases, "row_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_warehouse(spark, release_dirs[1], scratch)
    assert len(finished_releases(spark, scratch)) == 1
    refresh_warehouse(spark, release_dirs[2], scratch)
    clean, stored = CleanTables(Extracts(spark, release_dirs[2])), current_tables(spark, scratch)
    for name, key in TABLE_KEYS.items():
        changed = row_changes(clean.table(name), stored.table(name), key).where("change != 'unchanged'")
        assert changed.isEmpty(), name

    report = {(r.summary, r.item): (r.old_count, r.new_count) for r in refresh_summaries(spark, scratch).collect()}
    old, new = (fresh_counts(CleanTables(Extracts(spark, release_dirs[i]))) for i in (0, 2))
    assert report == {key: (old.get(key, 0), new.get(key, 0)) for key in old.keys() | new.keys()}
    current = finished_releases(spark, scratch)[-1]
    assert {(r.summary, r.item): r.patent_count for r in stored_counts(spark, current).collect()} == new


def test_the_current_release_again_writes_nothing(spark, release_dirs, scratch):
    first = refresh_warehouse(spark, release_dirs[0], scratch)
    again = refresh_warehouse(spark, release_dirs[0], scratch)
    assert len(finished_releases(spark, scratch)) == 1
    rows = {r.table_name: r.added_rows for r in first.collect()}
    assert {tuple(r) for r in again.collect()} == {(name, 0, 0, 0, n) for name, n in rows.items()}


def test_an_inventor_who_moves_takes_all_patents_along(spark, release_dirs, scratch, tmp_path):
    """Only a location changes, so no patent or link does."""
    for name in EXTRACT_NAMES:
        lines = spark.read.parquet(f"{release_dirs[0]}/{name}.parquet")
        if name == "locations":
            lines = lines.withColumn("disambig_country", F.lit("ZZ"))
        lines.write.parquet(f"{tmp_path}/moved/{name}.parquet")
    root = f"{scratch}/root"
    for source in (release_dirs[0], f"{tmp_path}/moved"):
        refresh_warehouse(spark, source, root)
        report = refresh_summaries(spark, root)
    countries = {r.item: r.new_count for r in report.where("summary = 'country'").collect() if r.new_count}
    assert countries == {"ZZ": fresh_counts(current_tables(spark, root))["country", "ZZ"]}


def test_a_refresh_of_counts_stores_the_few_patents_it_recounts(spark, release_dirs, scratch):
    first, second = release_dirs[:2]
    refresh_warehouse(spark, first, scratch)
    refresh_summaries(spark, scratch)
    refresh_warehouse(spark, second, scratch)
    refresh_summaries(spark, scratch)
    folder = finished_releases(spark, scratch)[-1].folder
    touched = spark.read.parquet(f"{folder}/_changes/_touched")
    changed = spark.read.parquet(f"{folder}/_changes/patents").select("patent_id")
    assert touched.count() == touched.distinct().count() > 0
    assert changed.subtract(touched).isEmpty()


def test_links_are_compared_by_value_not_by_digest(spark):
    links = spark.createDataFrame([("1", "a", 0), ("2", "a", None), ("3", "a", 1)], "patent_id string, inventor_id string, n int")
    newer = spark.createDataFrame([("1", "a", None), ("2", "a", None), ("3", "a", 1)], links.schema)
    changes = row_changes(links, newer, ["patent_id", "inventor_id"])
    assert {r.patent_id: r.change for r in changes.collect()} == {"1": "changed", "2": "unchanged", "3": "unchanged"}
    plan = changes._jdf.queryExecution().toString()
    assert "sha2" not in plan and "md5" not in plan
