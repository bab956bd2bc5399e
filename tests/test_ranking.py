"""Ranks and per-group top-k against brute-force answers."""

import random

from grantscope.operators.ranking import competition_rank, top_k, top_k_per_group


def _brute_rank(rows, group_of):
    out = {}
    for key, g, n in rows:
        out[key] = 1 + sum(1 for _, g2, n2 in rows if group_of(g2) == group_of(g) and n2 > n)
    return out


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:03d}", rnd.choice(["US", "JP", None, ""]), rnd.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, g string, n long")
    ranked = competition_rank(df, "n", "r_group", ["g"], dense_name="d_group")
    ranked = competition_rank(ranked, "n", "r_all")
    got = {r.k: (r.r_group, r.r_all, r.d_group) for r in ranked.collect()}
    assert len(got) == len(rows)
    by_group = _brute_rank(rows, lambda g: g)
    overall = _brute_rank(rows, lambda g: 0)
    for key, g, n in rows:
        dense = 1 + len({n2 for _, g2, n2 in rows if g2 == g and n2 > n})
        assert got[key] == (by_group[key], overall[key], dense)


def test_ties_share_a_rank_and_the_next_skips(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 6), ("d", 5)], "k string, n long")
    got = {r.k: (r.r, r.d) for r in competition_rank(df, "n", "r", dense_name="d").collect()}
    assert got == {"a": (1, 1), "b": (1, 1), "c": (3, 2), "d": (4, 3)}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", 3, ["k"]).collect()] == ["c", "a", "b"]


def test_top_k_per_group_with_a_dominant_group(spark):
    rows = [("big", f"k{i:04d}", i % 37) for i in range(2000)] + [("small", "z", 3), ("small", "y", 3)]
    df = spark.createDataFrame(rows, "g string, k string, n long").repartition(7)
    got = top_k_per_group(df, ["g"], "n", 5, ["k"]).collect()
    big = sorted((r.position, r.k) for r in got if r.g == "big")
    expected = sorted(((n, k) for g, k, n in rows if g == "big"), key=lambda t: (-t[0], t[1]))[:5]
    assert [k for _, k in big] == [k for _, k in expected]
    assert sorted((r.position, r.k) for r in got if r.g == "small") == [(1, "y"), (2, "z")]
