"""People behind inventor ids, against a plain search over all pairs of ids."""

from collections import defaultdict
from types import SimpleNamespace

import pytest

from grantscope.operators.components import smallest_reachable
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.identities import inventor_identities
from grantscope.plans.wording import folded
from grantscope.sources.extracts import Extracts


def people(inventors, links, companies):
    """inventor_id -> (person_id, id_count, patent_count)."""
    patents, contacts = defaultdict(set), defaultdict(set)
    teams, owners, names = defaultdict(set), defaultdict(set), defaultdict(list)
    for patent, inventor in links:
        patents[inventor].add(patent)
        teams[patent].add(inventor)
    for patent, company in companies:
        owners[patent].add(company)
    for inventor, name in inventors:
        contacts[inventor] = {("i", c) for p in patents[inventor] for c in teams[p]} | {
            ("c", c) for p in patents[inventor] for c in owners[p]}
        if name is not None:
            names[folded(name)].append(inventor)
    group = {i: {i} for i, _ in inventors}
    for same in names.values():
        for a in same:
            for b in same:
                if group[a] is not group[b] and (contacts[a] & contacts[b]) - {("i", a), ("i", b)}:
                    group[a] |= group[b]
                    for other in group[b]:
                        group[other] = group[a]
    return {i: (min(g), len(g), len(set().union(*(patents[x] for x in g)))) for i, g in group.items()}


def found(tables):
    return {r.inventor_id: (r.person_id, r.id_count, r.patent_count) for r in inventor_identities(tables).collect()}


def test_made_up_people(spark):
    # a and b share colleague x, b and c a company; d only shares a patent with a; e has no name.
    inventors = [("a", "Zoé Li"), ("b", "ZOE LI "), ("c", "zoe li"), ("d", "Zoe Li"), ("e", None), ("x", "Xu"), ("f", None)]
    links = [("1", "a"), ("1", "x"), ("2", "b"), ("2", "x"), ("3", "b"), ("4", "c"), ("5", "a"), ("5", "d"), ("6", "e"), ("7", "f")]
    companies = [("3", "k"), ("4", "k"), ("6", "k"), ("7", "k")]
    tables = SimpleNamespace(
        inventors=spark.createDataFrame(inventors, "inventor_id string, full_name string"),
        patent_inventors=spark.createDataFrame(links, "patent_id string, inventor_id string"),
        patent_companies=spark.createDataFrame(companies, "patent_id string, company_id string"))
    got = found(tables)
    assert got == people(inventors, links, companies)
    assert got["c"] == ("a", 3, 5) and got["d"] == ("d", 1, 1) and got["e"] == ("e", 1, 1)


@pytest.mark.parametrize("drop", ["sf001", "odd_dir"])
def test_people_of_a_drop(spark, request, drop):
    tables = CleanTables(Extracts(spark, request.getfixturevalue(drop)))
    rows = lambda df, *columns: [tuple(r) for r in df.select(*columns).collect()]
    expected = people(rows(tables.inventors, "inventor_id", "full_name"), rows(tables.patent_inventors, "patent_id", "inventor_id"),
                      rows(tables.patent_companies, "patent_id", "company_id"))
    assert found(tables) == expected


def test_long_chains_are_followed(spark):
    names = [f"{n:03d}" for n in range(70)]
    chain = spark.createDataFrame(list(zip(names, names[1:])) + [("x", "y"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in smallest_reachable(chain).collect()} == {(n, "000") for n in names} | {("x", "x"), ("y", "x")}
