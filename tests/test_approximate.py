"""Approximate jobs stay within their promised bounds of the exact answers."""

import random

from pyspark.sql import functions as F

from grantscope import jobs
from grantscope.operators.sketches import heavy_hitters
from grantscope.plans import queries as q
from grantscope.plans.cleaning import CleanTables
from grantscope.sources.extracts import Extracts


def test_approx_top_countries(spark, sf001):
    t = CleanTables(Extracts(spark, sf001))
    exact = {r.country: r.patent_count for r in q.country_patent_counts(t).collect()}
    got = {r.country: r.patent_count for r in jobs.approx_top_countries(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for c, n in got.items():
        assert abs(n - exact[c]) <= 0.02 * exact[c]
        assert exact[c] >= 0.96 * twentieth
    for c, n in exact.items():
        if n > 1.04 * twentieth:
            assert c in got


def test_approx_distinct_inventors_by_year(spark, sf001):
    t = CleanTables(Extracts(spark, sf001))
    exact = {
        r.year: r.n for r in t.patent_inventors.join(t.patent_core, "patent_id")
        .groupBy("year").agg(F.count_distinct("inventor_id").alias("n")).collect()
    }
    got = {r.year: r.inventors for r in jobs.approx_distinct_inventors_by_year(spark, sf001).collect()}
    assert set(got) == {r.year for r in t.patent_core.select("year").distinct().collect()}
    for y, n in got.items():
        assert abs(n - exact.get(y, 0)) <= 0.05 * exact.get(y, 0)


def test_approx_top_inventors(spark, sf001):
    t = CleanTables(Extracts(spark, sf001))
    exact = {r.inventor_id: r.patent_count for r in q.inventor_patent_counts(t).collect()}
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r.inventor_id: r.patent_count for r in jobs.approx_top_inventors(spark, sf001).collect()}
    assert len(got) <= 20
    for i, n in got.items():
        assert abs(n - exact[i]) <= 0.01 * total
    for i, n in exact.items():
        if n > twentieth + 0.02 * total:
            assert i in got


def test_heavy_hitter_bound_with_many_partitions_and_a_dominant_key(spark):
    rnd = random.Random(11)
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 400)}" for _ in range(6000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(9)
    tracked = 96
    est = {r.k: r.estimate for r in heavy_hitters(df, "k", 20, tracked).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    bound = len(keys) * 3.5 / tracked
    assert "hot" in est and len(est) <= 20
    for k, n in est.items():
        assert abs(n - exact[k]) <= bound
    assert all(k in est for k, n in exact.items() if n > 2 * bound)
