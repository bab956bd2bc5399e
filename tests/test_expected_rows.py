"""Rankings, shares and snapshots of a small warehouse, with results worked out by hand."""

import pytest

from grantscope.plans import analytics, queries
from grantscope.plans.sql_runner import SECTOR_LEADERS_SQL, run_sql
from grantscope.plans.warehouse import StoredTables
from grantscope.schemas import WAREHOUSE

YEARS = {"p1": 2000, "p2": 2000, "p3": 2004, "p4": 2005, "p5": 2005, "p6": 2010, "p7": 2011, "p8": 2011}
INVENTORS = {"a": ("Ann Ash", "US", "p1 p2 p3 p4 p5 p6 p7"), "b": ("Ben Bay", "DE", "p1 p2 p3 p4 p5 p6"),
             "c": ("Cem Can", "US", "p3 p4 p5 p6 p7 p8"), "d": ("Dee Day", None, "p1 p2"), "e": ("Eve Elm", "FR", "p8")}
COMPANIES = {"k1": ("Kite", "US", "p1 p2 p3"), "k2": ("Loom", "US", "p1 p4"), "k3": ("Mill", "JP", "p5 p6"),
             "k4": ("Nail", None, "p7"), "k5": ("Oven", "DE", "p8"), "k6": ("Pump", "JP", "p8")}
SECTORS = {"p1": "Chemistry", "p2": "Chemistry", "p3": "Chemistry", "p4": "Electricity", "p5": "Electricity",
           "p6": "Instruments", "p7": "Instruments", "p8": None}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    rows = {
        "patents": [(p, f"Title {p}", None, None, None, year, "utility", 1, 0) for p, year in YEARS.items()],
        "inventors": [(i, *name.split(), name, country, None, None, None, None) for i, (name, country, _) in INVENTORS.items()],
        "companies": [(c, name, 2, country, None) for c, (name, country, _) in COMPANIES.items()],
        "patent_inventors": [(p, i, 0) for i, (_, _, patents) in INVENTORS.items() for p in patents.split()],
        "patent_companies": [(p, c, 0) for c, (_, _, patents) in COMPANIES.items() for p in patents.split()],
        "patent_classifications": [(p, "A", "A01", "A01B", "A01B1/00", "inventional", 1.0, s, "Field") for p, s in SECTORS.items()],
    }
    for name, schema in WAREHOUSE.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}")
    return StoredTables(spark, folder)


def rows(df):
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in df.collect()]


def test_five_year_snapshots(tables):
    assert rows(analytics.five_year_snapshots(tables)) == [(2000, 2), (2005, 2), (2010, 1)]


def test_milestones_without_patents_are_skipped(spark, tables):
    milestones = spark.createDataFrame([(2011, "later"), (2007, "quiet"), (2005, "early")], "year int, label string")
    assert rows(analytics.annotate_events(tables, milestones)) == [(2005, "early", 2), (2011, "later", 2)]


def test_countries_of_the_top_inventors(tables):
    assert rows(analytics.inventor_nationality_mix(tables)) == [("US", 2, 50.0), ("DE", 1, 25.0), ("FR", 1, 25.0)]


def test_countries_of_the_top_companies(tables):
    assert rows(analytics.company_country_mix(tables)) == [("US", 2, 5, 55.5556), ("JP", 2, 3, 33.3333), ("DE", 1, 1, 11.1111)]


def test_sector_shares(tables):
    assert rows(analytics.sector_shares(tables)) == [
        ("Chemistry", 3, 1, 42.8571), ("Electricity", 2, 2, 28.5714), ("Instruments", 2, 2, 28.5714)]


def test_headline_figures(tables):
    assert rows(analytics.headline_kpis(tables)) == [(8, 5, 6, "Ann Ash", 7, "US", 100.0)]


def test_choices_and_rankings_of_one_country(tables):
    assert rows(queries.country_filter_choices(tables)) == [("All", 1), ("DE", 2), ("US", 3)]
    ranked = [("Ann Ash", "US", 7, 1, 1, 1), ("Ben Bay", "DE", 6, 2, 2, 1), ("Cem Can", "US", 6, 2, 2, 2)]
    assert rows(queries.rankings_by_country(tables)) == ranked
    assert rows(queries.rankings_by_country(tables, "US")) == [ranked[0], ranked[2]]
    assert rows(queries.rankings_by_country(tables, "us")) == []


def test_the_first_companies_in_ascending_order(tables):
    """Of three companies with one patent, the one with the largest id misses the cut."""
    assert rows(queries.top_n_resorted(tables, 5)) == [
        ("k4", "Nail", 1, 1), ("k5", "Oven", 1, 2), ("k2", "Loom", 2, 3), ("k3", "Mill", 2, 4), ("k1", "Kite", 3, 5)]
    assert rows(queries.top_inventors_resorted(tables, 5))[0] == ("e", "Eve Elm", 1, 1)


def test_sector_rankings_inside_caller_sql(spark, tables):
    leaders = rows(run_sql(spark, tables, SECTOR_LEADERS_SQL, {"min_patents": 1}))
    assert sorted(leaders) == [
        ("Chemistry", "Kite", 3, 1), ("Chemistry", "Loom", 1, 2), ("Electricity", "Loom", 1, 1), ("Electricity", "Mill", 1, 1),
        ("Instruments", "Mill", 1, 1), ("Instruments", "Nail", 1, 1)]
    own = "SELECT wipo_sector, count(*) FROM ranked_sector_companies(2) WHERE sector_rank = 1 GROUP BY wipo_sector"
    assert rows(run_sql(spark, tables, own)) == [("Chemistry", 1)]
    joined = """SELECT i.full_name, r.patent_count, r.country_rank FROM ranked_country_inventors(6) r JOIN inventors i USING (inventor_id)
                WHERE r.country = 'US' ORDER BY 1"""
    assert rows(run_sql(spark, tables, joined)) == [("Ann Ash", 7, 1), ("Cem Can", 6, 2)]
    assert not spark.catalog.functionExists("ranked_sector_companies")
