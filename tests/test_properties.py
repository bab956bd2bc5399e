"""Properties of the clean tables: keys, parents, partition-independence, reject accounting."""

import pytest
from pyspark.sql import functions as F

from grantscope import jobs
from grantscope.plans import queries as q
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.validation import link_key_rejects
from grantscope.schemas import WAREHOUSE
from grantscope.sources.extracts import Extracts

KEYS = {
    "patents": ["patent_id"],
    "inventors": ["inventor_id"],
    "companies": ["company_id"],
    "patent_inventors": ["patent_id", "inventor_id"],
    "patent_companies": ["patent_id", "company_id"],
    "patent_classifications": ["patent_id"],
}


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return CleanTables(Extracts(spark, odd_dir))


@pytest.mark.parametrize("name", list(WAREHOUSE))
def test_keys_are_unique_and_present(clean, name):
    t = clean.table(name)
    keys = KEYS[name]
    assert t.where(" OR ".join(f"{k} IS NULL" for k in keys)).isEmpty()
    assert t.count() == t.select(*keys).distinct().count()


def test_links_have_parents(clean):
    for child, parent, key in [("patent_inventors", "inventors", "inventor_id"),
                               ("patent_companies", "companies", "company_id"),
                               ("patent_inventors", "patents", "patent_id"),
                               ("patent_companies", "patents", "patent_id"),
                               ("patent_classifications", "patents", "patent_id")]:
        assert clean.table(child).join(clean.table(parent), key, "left_anti").isEmpty(), (child, parent)


def test_kept_and_refused_links_account_for_every_candidate(clean):
    candidates = clean.inventor_mention_lines.select("patent_id", "inventor_id", "inventor_sequence").distinct()
    refused = link_key_rejects(clean)
    assert refused.count() + clean.patent_inventors.count() == candidates.count()


@pytest.mark.parametrize("name", ["clean_patents", "clean_inventors", "top_countries", "ranked_inventors",
                                  "inventor_rankings_by_country", "top_companies_per_year"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(getattr(jobs, name)(spark, sf001).collect(), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_kept_set_matches_full_patents(clean):
    assert clean.kept_patent_ids.exceptAll(clean.patents.select("patent_id")).isEmpty()
    assert clean.patents.select("patent_id").exceptAll(clean.kept_patent_ids).isEmpty()
    assert clean.patent_years.count() == clean.patents.count()


def test_every_year_has_as_many_type_rows_as_distinct_types(spark, sf001):
    t = CleanTables(Extracts(spark, sf001))
    types = {r.year: r.patent_types for r in q.yearly_trends(t).collect()}
    rows = {r.year: r.n for r in jobs.patent_type_yearly_counts(spark, sf001).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert types == rows


def test_refused_links_shuffle_the_mentions_once(spark):
    mentions = spark.createDataFrame(
        [(1, "p", "a", "0"), (2, "p", "a", "0"), (3, "p", "a", "1"), (4, "p", None, "2"), (5, "q", "a", None)],
        "line_no long, patent_id string, inventor_id string, inventor_sequence string")
    refused = link_key_rejects(CleanTables(None, kept_mentions={"inventor_mentions": mentions}))
    plan = refused._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in refused.collect()} == {("p", None, "2", "null_key"), ("p", "a", "1", "duplicate_key")}
    assert refused.count() == 2
