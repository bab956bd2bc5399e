"""Cleaning rules on a small hand-made drop of extracts (all rows made up for the test)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantscope import jobs
from grantscope.schemas import EXTRACT_COLUMNS
from tests.oracle import assert_same, duck


def _write(folder, name, rows):
    cols = ["line_no", *EXTRACT_COLUMNS[name]]
    data = {c: [r.get(c) for r in rows] for c in cols}
    data["line_no"] = list(range(1, len(rows) + 1))
    schema = pa.schema([("line_no", pa.int64())] + [(c, pa.string()) for c in cols[1:]])
    pq.write_table(pa.table(data, schema=schema), f"{folder}/{name}.parquet")


def G(pid, date, title="T", ptype="utility", claims="3", withdrawn="0"):
    return dict(patent_id=pid, patent_date=date, patent_title=title, patent_type=ptype, num_claims=claims,
                withdrawn=withdrawn)


@pytest.fixture(scope="module")
def drop(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("edges"))
    _write(d, "patent_grants", [
        G("p1999", "1999-12-31"), G("p2000", "2000-01-01"), G("p2025", "2025-12-31"), G("p2026", "2026-01-01"),
        G("pjunk", "junk"),
        G("pnotitle", "2010-05-05", title=None), G("pnotitle", "2010-05-06", title="Later title"),
        G("plate", "1995-01-01", title="Old"), G("plate", "2011-01-01", title="New"),
        G("pwd", "2012-02-02", withdrawn="1", claims="NA"),
        G("pmulti", "2013-03-03"),
        G("pad", "2014-04-04"),
        G("plead", "2015-05-05"),
        G("pcty", "2016-06-06"),
        G("plead", "2016-01-01", title="ignored second grant line"),
    ])
    _write(d, "patent_abstracts", [
        dict(patent_id="pmulti", patent_abstract="first abstract"),
        dict(patent_id="pmulti", patent_abstract="second abstract"),
        dict(patent_id="orphan", patent_abstract="x"),
    ])
    _write(d, "patent_applications", [
        dict(patent_id="pmulti", filing_date="2001-02-30"),
        dict(patent_id="pmulti", filing_date="2001-01-01"),
        dict(patent_id="pwd", filing_date="1074-08-14"),
        dict(patent_id="p2000", filing_date="1999-06-01"),
    ])
    _write(d, "locations", [
        dict(location_id="L-us", disambig_country="US", disambig_city="Austin", latitude="30.1", longitude=""),
        dict(location_id="L-na", disambig_country="NA", disambig_city="Windhoek"),
        dict(location_id="L-jp", disambig_country="JP", latitude="35.5", longitude="139.6"),
        dict(location_id="L-us", disambig_country="CA", disambig_city="changed later"),
    ])
    _write(d, "inventor_mentions", [
        dict(patent_id="pcty", inventor_sequence="0", inventor_id="i-us1", disambig_inventor_name_first="Ann",
             disambig_inventor_name_last="Lee", location_id="L-us"),
        dict(patent_id="pcty", inventor_sequence="1", inventor_id="i-us2", location_id="L-us"),
        dict(patent_id="pcty", inventor_sequence="2", inventor_id="i-jp", disambig_inventor_name_first=" Ko",
             location_id="L-jp"),
        dict(patent_id="pmulti", inventor_sequence="2", inventor_id="i-twice", location_id=None),
        dict(patent_id="pmulti", inventor_sequence="0", inventor_id="i-twice", location_id="L-us"),
        dict(patent_id="pmulti", inventor_sequence="1", inventor_id="i-na", location_id="L-na"),
        dict(patent_id=" pad", inventor_sequence="0", inventor_id="i-pad"),
        dict(patent_id="p1999", inventor_sequence="0", inventor_id="i-old"),
        dict(patent_id="plead", inventor_sequence="0", inventor_id="NULL"),
        dict(patent_id="plead", inventor_sequence="0", inventor_id="i-lead", disambig_inventor_name_last="Solo"),
        dict(patent_id="pcty", inventor_sequence="0", inventor_id="i-us1", location_id="L-us"),
    ])
    _write(d, "assignee_mentions", [
        dict(patent_id="plead", assignee_sequence="0", assignee_id="a-person", disambig_assignee_organization=None,
             assignee_type="4"),
        dict(patent_id="plead", assignee_sequence="1", assignee_id="a-co", disambig_assignee_organization="Acme ",
             assignee_type="2.0", location_id="L-jp"),
        dict(patent_id="pcty", assignee_sequence="0", assignee_id="a-co", disambig_assignee_organization="acme",
             assignee_type="2", location_id="L-us"),
        dict(patent_id="pmulti", assignee_sequence="0", assignee_id="a-x", disambig_assignee_organization="X Ltd",
             assignee_type="NULL", location_id="nowhere"),
    ])
    _write(d, "cpc_entries", [
        dict(patent_id="pmulti", cpc_type="additional", cpc_section="A", cpc_group="A1"),
        dict(patent_id="pmulti", cpc_type="Inventional", cpc_section="B", cpc_group="B1"),
        dict(patent_id="pmulti", cpc_type="inventional ", cpc_section="C", cpc_group="C1"),
        dict(patent_id="pmulti", cpc_type="inventional", cpc_section="D", cpc_group="D1"),
        dict(patent_id="pad  ", cpc_type="inventional", cpc_section="E", cpc_group="E1"),
        dict(patent_id="pcty", cpc_type="inventional", cpc_section="F", cpc_group=""),
        dict(patent_id="pcty", cpc_type="inventional", cpc_section="G", cpc_group="G1"),
        dict(patent_id="pwd", cpc_type="inventional", cpc_section="H", cpc_group="H1"),
    ])
    _write(d, "wipo_entries", [
        dict(patent_id="\tpad", wipo_field_id="4.0", wipo_sector_title="Chemistry", wipo_field_title="F4"),
        dict(patent_id="pmulti", wipo_field_id="7", wipo_sector_title="Mechanics", wipo_field_title="F7"),
        dict(patent_id="plead", wipo_field_id="1", wipo_sector_title="Electrical", wipo_field_title="F1"),
    ])
    return d


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_patents(spark, drop):
    p = _by(jobs.clean_patents(spark, drop), "patent_id")
    assert sorted(p) == ["p2000", "p2025", "pad", "pcty", "plate", "plead", "pmulti", "pwd"]
    assert p["plate"].title == "New" and p["plate"].year == 2011
    assert p["pmulti"].abstract == "first abstract" and p["pmulti"].filing_date is None
    assert p["pwd"].withdrawn == 1 and p["pwd"].num_claims is None and p["pwd"].filing_date is None
    assert p["p2000"].filing_date == dt.date(1999, 6, 1)
    assert p["plead"].grant_date == dt.date(2015, 5, 5)


def test_inventors_and_links(spark, drop):
    inv = _by(jobs.clean_inventors(spark, drop), "inventor_id")
    assert sorted(inv) == ["i-jp", "i-lead", "i-na", "i-twice", "i-us1", "i-us2"]
    assert inv["i-twice"].country is None
    assert inv["i-na"].country is None and inv["i-na"].city == "Windhoek"
    assert inv["i-us2"].full_name is None
    assert inv["i-jp"].full_name == "Ko" and inv["i-jp"].first_name == " Ko"
    assert inv["i-us1"].country == "US" and inv["i-us1"].latitude == pytest.approx(30.1)
    assert inv["i-us1"].longitude is None
    links = {(r.patent_id, r.inventor_id): r.inventor_sequence for r in jobs.clean_patent_inventors(spark, drop).collect()}
    assert links[("pmulti", "i-twice")] == 2
    assert ("pad", "i-pad") not in links and (" pad", "i-pad") not in links
    assert len(links) == 6


def test_companies_and_links(spark, drop):
    co = _by(jobs.clean_companies(spark, drop), "company_id")
    assert sorted(co) == ["a-co", "a-x"]
    assert co["a-co"].name == "Acme " and co["a-co"].assignee_type == 2 and co["a-co"].country == "JP"
    assert co["a-x"].assignee_type is None and co["a-x"].country is None
    links = {(r.patent_id, r.company_id): r.assignee_sequence for r in jobs.clean_patent_companies(spark, drop).collect()}
    assert links == {("plead", "a-co"): 1, ("pcty", "a-co"): 0, ("pmulti", "a-x"): 0}


def test_classifications(spark, drop):
    c = _by(jobs.clean_classifications(spark, drop), "patent_id")
    assert sorted(c) == ["pad", "pmulti", "pwd"]
    assert c["pmulti"].cpc_section == "D" and c["pmulti"].wipo_sector == "Mechanics"
    assert c["pad"].wipo_field_id == 4.0 and c["pad"].wipo_sector == "Chemistry"
    assert c["pwd"].wipo_sector is None


def test_queries_on_edges(spark, drop):
    countries = {r.country: (r.patent_count, r.share_pct) for r in jobs.top_countries(spark, drop).collect()}
    assert countries == {"US": (1, 12.5), "JP": (1, 12.5)}
    leads = jobs.patents_with_leads(spark, drop).collect()
    assert [r.patent_id for r in leads] == ["pcty"]
    assert [r.patent_count for r in jobs.top_companies(spark, drop).collect()] == [2, 1]


@pytest.mark.parametrize("name", [
    "clean_patents", "clean_locations", "clean_inventors", "clean_patent_inventors", "clean_companies",
    "clean_patent_companies", "clean_classifications", "top_countries", "patents_with_leads",
])
def test_edges_match_sql(spark, drop, name):
    assert_same(getattr(jobs, name)(spark, drop), duck(drop, name))


def test_profile_fails_without_a_required_column(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from grantscope.sources.extracts import MissingColumnError

    d = str(tmp_path)
    pq.write_table(pa.table({"line_no": pa.array([1], pa.int64()), "patent_id": ["p"]}),
                   f"{d}/patent_grants.parquet")
    with pytest.raises(MissingColumnError, match="patent_date"):
        jobs.extract_missing_profile(spark, d)


def test_others_slice_exists_with_few_countries(spark, drop):
    rows = [tuple(r) for r in jobs.top_with_others(spark, drop).collect()]
    assert rows == [("JP", 1, 50.0), ("US", 1, 50.0), ("Others", 0, 0.0)]


def test_growth_skips_missing_years(spark, drop):
    rows = jobs.yoy_growth(spark, drop).collect()
    years = [r.year for r in rows]
    assert years == sorted(years) and 2001 not in years and len(years) >= 3
    assert rows[0].growth_pct == 0.0 and rows[0].trend == "Growth"
    for prev, cur in zip(rows, rows[1:]):
        assert cur.growth_pct == pytest.approx(100 * (cur.patent_count / prev.patent_count - 1))


def test_values_too_long_or_of_the_wrong_type(spark, drop, tmp_path):
    found = {tuple(r) for r in jobs.warehouse_type_violations(spark, drop).collect()}
    assert found == {("patent_applications", 1, "filing_date", "2001-02-30"),
                     ("patent_applications", 3, "filing_date", "1074-08-14")}
    d = str(tmp_path)
    _write(d, "patent_abstracts", [dict(patent_id="p" * 21), dict(patent_id="p" * 20)])
    _write(d, "patent_applications", [])
    _write(d, "locations", [dict(latitude="1.2.3", longitude="-1.5e2"), dict(latitude="+.5", longitude="NA")])
    _write(d, "inventor_mentions", [dict(inventor_sequence="2147483648"), dict(inventor_sequence="-2147483648")])
    _write(d, "assignee_mentions", [dict(assignee_type="2.5"), dict(assignee_type="3.00"), dict(assignee_type="x")])
    _write(d, "cpc_entries", [dict(patent_id=" " + "p" * 20), dict(patent_id=" " + "p" * 21, cpc_section="A" * 11)])
    _write(d, "wipo_entries", [dict(wipo_field_id="4.0"), dict(wipo_field_id="four")])
    assert {tuple(r) for r in jobs.warehouse_type_violations(spark, d).collect()} == {
        ("patent_abstracts", 1, "patent_id", "p" * 21), ("locations", 1, "latitude", "1.2.3"),
        ("inventor_mentions", 1, "inventor_sequence", "2147483648"), ("assignee_mentions", 1, "assignee_type", "2.5"),
        ("assignee_mentions", 3, "assignee_type", "x"), ("cpc_entries", 2, "patent_id", " " + "p" * 21),
        ("cpc_entries", 2, "cpc_section", "A" * 11), ("wipo_entries", 2, "wipo_field_id", "four")}


def test_company_names_without_case_accents_and_trailing_spaces(spark, drop):
    from grantscope.plans.wording import folded

    assert folded("Société X") == folded("SOCIETE X ") and folded("Weiß") == folded("WEISS")
    assert folded("Ørsted") != folded("Orsted") and folded(" X") != folded("X") and folded("ﬁn") == "fin"
    assert sorted(map(tuple, jobs.company_name_groups(spark, drop).collect())) == [("Acme ", 2, 1, 2), ("X Ltd", 1, 1, 1)]


def test_every_refused_row_is_kept_with_a_reason(spark, drop, tmp_path):
    import os

    from grantscope.plans.warehouse import StoredTables, load_warehouse

    target = f"{tmp_path}/wh"
    load_warehouse(spark, drop, target)
    refused = lambda: {(r.table_name, r.patent_id, r.entity_id, r.reason)
                       for r in spark.read.parquet(f"{target}/_rejects/refused_rows").collect()}
    first = refused()
    assert first == {("patents", "pnotitle", None, "missing_title"), ("patent_classifications", "pcty", None, "null_key"),
                     ("patent_inventors", "plead", None, "null_key"),
                     ("patent_inventors", "pmulti", "i-twice", "duplicate_key")}
    # An inventor missing from the stored parent table, with the links still to be loaded.
    others = StoredTables(spark, target).inventors.where("inventor_id != 'i-lead'").collect()
    spark.createDataFrame(others, StoredTables(spark, target).inventors.schema).write.mode("overwrite").parquet(
        f"{target}/inventors")
    os.remove(f"{target}/patent_inventors/_SUCCESS")
    os.remove(f"{target}/_rejects/refused_rows/_SUCCESS")
    load_warehouse(spark, drop, target)
    assert refused() == first | {("patent_inventors", "plead", "i-lead", "missing_parent")}


def test_profile_lists_the_columns_of_an_empty_extract(spark, tmp_path):
    from grantscope.plans.validation import missing_profile
    from grantscope.sources.extracts import Extracts

    _write(str(tmp_path), "patent_abstracts", [])
    rows = missing_profile(Extracts(spark, str(tmp_path)), ["patent_abstracts"]).collect()
    assert sorted(map(tuple, rows)) == [("patent_abstracts", "patent_abstract", 0, 0, 0), ("patent_abstracts", "patent_id", 0, 0, 0)]


def test_inventors_who_move(spark, drop, tmp_path):
    d = str(tmp_path)
    _write(d, "patent_grants", [G("a", "2001-01-01"), G("b", "2001-02-01"), G("c", "2001-03-01"), G("d", "2005-01-01"),
                                G("e", "2007-01-01"), G("f", "2003-01-01")])
    _write(d, "locations", [dict(location_id=c, disambig_country=c) for c in ("US", "JP", "DE")])
    at = lambda patent, place: dict(patent_id=patent, inventor_id="i", location_id=place)
    _write(d, "inventor_mentions", [at("a", "US"), at("a", "US"), at("b", "JP"), at("c", "JP"), at("d", "DE"),
                                    at("e", "JP"), at("f", None)])
    moves = {tuple(r) for r in jobs.inventor_migration(spark, d).collect()}
    assert moves == {("JP", "DE", 2005, 1), ("DE", "JP", 2007, 1)}
