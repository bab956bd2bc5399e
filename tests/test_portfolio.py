"""Pendency per year against a brute-force computation."""

import numpy as np

from grantscope import jobs
from grantscope.plans.cleaning import CleanTables
from grantscope.sources.extracts import Extracts


def test_grant_pendency_matches_brute_force(spark, sf001):
    patents = CleanTables(Extracts(spark, sf001)).patents.toPandas()
    patents = patents[patents.filing_date.notna()]
    got = {r.year: r for r in jobs.grant_pendency_by_year(spark, sf001).collect()}
    assert set(got) == set(patents.year.unique())
    for year, grp in patents.groupby("year"):
        days = np.array([(g - f).days for g, f in zip(grp.grant_date, grp.filing_date)])
        row = got[year]
        assert row.patents_with_filing == len(days)
        assert np.isclose(row.mean_days, days.mean())
        ordered = np.sort(days)
        # percentile_approx returns an element whose rank is within the sketch's error of the middle.
        rank = np.searchsorted(ordered, row.median_days, side="left")
        assert row.median_days in set(days.tolist())
        assert abs(rank - (len(days) - 1) / 2) <= len(days) / 10_000 + 1
