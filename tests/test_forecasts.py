"""Backtested trend models against numpy, learnt sectors, and sketches of inventors over spans of years."""

from collections import defaultdict

import numpy as np

from grantscope import jobs
from grantscope.plans.sectors import missing_sector_prediction
from grantscope.plans.trends import country_yearly_trends
from grantscope.plans.queries import yearly_trends


def test_backtest_equals_fits_by_numpy(spark, sf001):
    clean = jobs.clean_tables(spark, sf001)
    series = defaultdict(dict)
    series[None] = {r.year: r.patent_count for r in yearly_trends(clean).collect()}
    for r in country_yearly_trends(clean).collect():
        series[r.country][r.year] = r.patent_count
    errors = defaultdict(list)
    for country, counts in series.items():
        years = sorted(counts)
        for place in range(2, len(years)):
            known = np.array(years[:place + 1], float)
            centre = known.mean()
            models = [np.polyfit(known - centre, [counts[y] for y in years[:place + 1]], degree) for degree in (1, 2)]
            for year in range(years[place] + 1, years[place] + 6):
                if year in counts:
                    guesses = [int(round(np.polyval(m, year - centre), 6)) for m in models]
                    errors[country, year - years[place]].append([100 * abs(g - counts[year]) / counts[year] for g in guesses])
    got = {(r.country, r.years_ahead): r for r in jobs.forecast_backtest(spark, sf001).collect()}
    assert got.keys() == errors.keys()
    for key, expected in errors.items():
        assert got[key].predictions == len(expected)
        assert np.allclose([got[key].linear_error_pct, got[key].polynomial_error_pct], np.mean(expected, axis=0)), key


def test_sectors_of_recent_patents_are_foreseen(spark, data_root):
    got = jobs.missing_sector_prediction(spark, f"{data_root}/sf0.1").toPandas()
    assert got.patent_id.is_unique and got.predicted_sector.notna().all()
    known = got[got.wipo_sector.notna()]
    assert set(known.year) == {2025} and len(known) > 1000
    assert (known.wipo_sector == known.predicted_sector).mean() > 0.98


def test_the_narrowest_known_code_decides(spark):
    class Tables:
        patent_classifications = spark.createDataFrame(
            [("a", "A", "A01", "A01B", "g1", "x"), ("b", "A", "A01", "A01B", "g1", "x"), ("c", "A", "A01", "A01C", "g2", "y"),
             ("d", "A", "A01", "A01C", "g2", None), ("e", "A", "A01", None, "g3", None), ("f", "Z", None, None, "g4", "y"),
             ("g", "A", "A02", "A02A", "g9", "x")],
            "patent_id string, cpc_section string, cpc_class string, cpc_subclass string, cpc_group string, wipo_sector string")
        patent_years = spark.createDataFrame([(i, 2025 if i == "f" else 2001) for i in "abcdefg"], "patent_id string, year int")

    assert {r.patent_id: r.predicted_sector for r in missing_sector_prediction(Tables).collect()} == {"d": "y", "e": "x", "f": "x"}
    Tables.patent_classifications = Tables.patent_classifications.where("wipo_sector IS NULL")
    assert {r.patent_id: r.predicted_sector for r in missing_sector_prediction(Tables).collect()} == {"d": None, "e": None}


def test_sketches_count_inventors_of_any_span(spark, sf001):
    clean = jobs.clean_tables(spark, sf001)
    links = clean.patent_inventors.join(clean.patent_years, "patent_id").select("year", "inventor_id").toPandas()
    got = jobs.inventors_by_span(spark, sf001).collect()
    years = links.year.nunique()
    assert len(got) == years * (years + 1) // 2
    for r in got:
        exact = links[links.year.between(r.first_year, r.last_year)].inventor_id.nunique()
        assert abs(r.inventors - exact) <= max(1, 0.04 * exact)
