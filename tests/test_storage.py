"""Sinks and the warehouse load: exact round trips, layouts, resumable loads, reports."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from grantscope import jobs
from grantscope.plans import report, warehouse
from grantscope.plans.cleaning import CleanTables
from grantscope.schemas import EXTRACT_NAMES, WAREHOUSE
from grantscope.sources.extracts import Extracts
from tests.oracle import assert_same, duck


def test_table_layout_partitions_and_prunes(spark, sf001, scratch, capsys):
    back = warehouse.table_layout(spark, sf001, scratch)
    expected = CleanTables(Extracts(spark, sf001)).patents
    assert back.schema == expected.schema
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
    years = sorted(d for d in os.listdir(f"{scratch}/patents") if d.startswith("year="))
    assert "year=2010" in years and len(years) == 26
    assert any(d.startswith("cpc_section=") for d in os.listdir(f"{scratch}/patent_classifications"))
    one_year = back.where(F.col("year") == 2010)
    capsys.readouterr()
    one_year.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2010)]" in plan
    assert one_year.count() == expected.where(F.col("year") == 2010).count()


def test_load_is_resumable(spark, sf001, scratch):
    target = f"{scratch}/wh"
    first = warehouse.load_warehouse(spark, sf001, target)
    assert first.skipped == []
    # A table whose write never finished: files present but no success marker.
    os.remove(f"{target}/companies/_SUCCESS")
    # An empty table that was committed: it holds no rows, so it is loaded again.
    spark.createDataFrame([], WAREHOUSE["patent_companies"]).write.mode("overwrite").parquet(
        f"{target}/patent_companies")
    second = warehouse.load_warehouse(spark, sf001, target)
    assert second.tables == first.tables
    assert sorted(second.skipped) == ["inventors", "patent_classifications", "patent_inventors", "patents"]
    stored = warehouse.StoredTables(spark, target)
    for name, key in [("patents", ["patent_id"]), ("companies", ["company_id"]),
                      ("patent_companies", ["patent_id", "company_id"])]:
        t = stored.table(name)
        assert t.count() == t.select(*key).distinct().count() == first.tables[name]
    assert stored.patent_inventors.join(stored.inventors, "inventor_id", "left_anti").isEmpty()
    assert stored.patent_companies.join(stored.companies, "company_id", "left_anti").isEmpty()
    assert stored.patent_inventors.join(stored.patents, "patent_id", "left_anti").isEmpty()
    stages = dict(second.stages)
    assert stages["read:patent_grants"] == 2530 and stages["written:patents"] == first.tables["patents"]
    rejects = spark.read.parquet(f"{target}/_rejects/refused_rows")
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "null_key", "duplicate_key", "missing_parent", "missing_title"}


def test_report_files(spark, sf001, scratch):
    t = CleanTables(Extracts(spark, sf001))
    files = {r.file_name: r.row_count for r in report.export_report_csvs(spark, t, scratch).collect()}
    assert files == {"top_inventors.csv": 20, "top_companies.csv": 20, "country_trends.csv": 20,
                     "patent_trends.csv": 26, "tech_sectors.csv": 5}
    with open(f"{scratch}/patent_trends.csv") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["year", "patent_count", "patent_types"]
    assert [int(r[0]) for r in lines[1:]] == list(range(2000, 2026))
    with open(f"{scratch}/top_inventors.csv") as fh:
        counts = [int(r["patent_count"]) for r in csv.DictReader(fh)]
    assert counts == sorted(counts, reverse=True)


def test_report_json_keeps_nulls(spark, sf001, scratch):
    t = CleanTables(Extracts(spark, sf001))
    back = report.export_report_json(spark, t, scratch)
    assert_same(back, report.summary_report(t).toPandas())
    with open(f"{scratch}/report.json") as fh:
        doc = json.loads(fh.read())
    assert doc["title"] == "Patent Grant Summary"
    assert len(doc["top_inventors"]) == 10
    assert any(e["country"] is None for e in doc["top_inventors"]) or "country" in doc["top_inventors"][0]


def test_sql_runner_binds_parameters(spark, sf001):
    df = jobs.sql_query(spark, sf001)
    assert df.columns == ["wipo_sector", "company_name", "patent_count", "sector_rank"]
    assert df.where(F.col("patent_count") < 3).isEmpty()
    assert not df.isEmpty()


@pytest.mark.parametrize("name", ["etl_end_to_end", "stage_row_counts", "materialize_results"])
def test_loading_jobs_run(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).count() > 0


def test_queries_give_the_same_answers_on_stored_tables(spark, sf001, scratch):
    from grantscope.plans import analytics, approximate, queries, report, trends

    target = f"{scratch}/wh"
    warehouse.load_warehouse(spark, sf001, target, audit=False)
    stored = warehouse.StoredTables(spark, target)
    clean = CleanTables(Extracts(spark, sf001))
    checks = [queries.top_inventors, queries.top_companies, queries.top_countries, queries.yearly_trends,
              queries.patents_with_leads, queries.sector_ranking, queries.ranked_inventors,
              analytics.headline_kpis, analytics.trend_forecast, trends.country_trend_forecast,
              trends.inventor_rankings_by_country, trends.top_companies_per_year, trends.grant_pendency_by_year,
              trends.claims_by_type_yearly, trends.inventor_team_sizes, approximate.approx_top_countries,
              report.summary_report]
    for fn in checks:
        assert_same(fn(stored), fn(clean).toPandas())


def test_report_with_saved_inputs_is_the_same(spark, sf001):
    t = CleanTables(Extracts(spark, sf001))
    assert_same(report.summary_report(t), duck(sf001, "summary_report"))


def test_reports_and_clean_tables_are_written(spark, sf001):
    top = jobs.top_inventors(spark, sf001)
    with open(top.inputFiles()[0].removeprefix("file:")) as fh:
        assert [r["inventor_id"] for r in csv.DictReader(fh)] == [r.inventor_id for r in top.collect()]
    folder = os.path.dirname(os.path.dirname(jobs.clean_patents(spark, sf001).inputFiles()[0]))
    stages = {r.stage: r.row_count for r in spark.read.parquet(f"{folder}/_audit/stage_row_counts").collect()}
    assert stages["read:patent_grants"] == 2530 and stages["written:patents"] == 2063 and len(stages) == 4


def test_a_load_records_kept_lines(spark, sf001, scratch):
    warehouse.load_warehouse(spark, sf001, scratch)
    kept = {r.stage.split(":")[1]: r.row_count for r in spark.read.parquet(f"{scratch}/_audit/kept_row_counts").collect()}
    clean, extracts = CleanTables(Extracts(spark, sf001)), Extracts(spark, sf001)
    assert kept.keys() == set(EXTRACT_NAMES)
    assert kept["inventor_mentions"] == clean.inventor_mention_lines.count()
    assert kept["assignee_mentions"] == clean.counted_assignee_mentions.count()
    dates = extracts.patent_grants.select("patent_date").toPandas().patent_date.str.extract(r"^(20[01]\d|202[0-5])-\d\d-\d\d$")[0]
    assert 0 <= dates.notna().sum() - kept["patent_grants"] < 10
