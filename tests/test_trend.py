"""Trend fits: a published yearly series, numpy least squares, and small cases."""

import numpy as np
from pyspark.sql import functions as F

from grantscope.operators.trend import fit_trends, forecast

# Granted patents per year 2000-2025 from a full national run, with the
# forecasts and fit qualities that run reported for them.
YEARLY = [
    176192, 184172, 184494, 187104, 181413, 157829, 196489, 182978, 185260, 192052,
    244599, 248101, 277285, 303658, 327014, 326969, 334674, 352587, 341104, 392618,
    390572, 363829, 360417, 350093, 373852, 378741,
]
LINEAR_2026_2030 = [416345, 426690, 437034, 447378, 457723]
QUADRATIC_2026_2030 = [411597, 420886, 430100, 439239, 448302]


def _series(spark, counts, first_year=2000, group=None):
    rows = [(group, first_year + i, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "g string, year int, patent_count long")


def test_published_forecast_is_reproduced(spark):
    fits = fit_trends(_series(spark, YEARLY).drop("g"))
    fc = forecast(fits).orderBy("year").collect()
    assert [r.linear for r in fc] == LINEAR_2026_2030
    assert [r.polynomial for r in fc] == QUADRATIC_2026_2030
    row = fits.collect()[0]
    assert round(row.linear_r2, 4) == 0.8877
    assert round(row.polynomial_r2, 4) == 0.8883
    assert row.n_years == 26


def test_matches_numpy_least_squares_per_group(spark):
    rng = np.random.default_rng(7)
    frames = []
    expected = {}
    for g in ["a", "b", "c"]:
        years = sorted(rng.choice(np.arange(2000, 2026), size=int(rng.integers(3, 20)), replace=False))
        counts = rng.integers(1, 5000, size=len(years))
        rows = [(g, int(y), int(c)) for y, c in zip(years, counts)]
        frames.append(spark.createDataFrame(rows, "g string, year int, patent_count long"))
        x = np.array(years, dtype=float)
        y = np.array(counts, dtype=float)
        lin = np.polyfit(x, y, 1)
        u = x - x.mean()
        quad = np.polyfit(u, y, 2)
        expected[g] = (lin[0], lin[1], x.mean(), quad[2], quad[1], quad[0])
    points = frames[0].unionByName(frames[1]).unionByName(frames[2])
    for r in fit_trends(points, ["g"]).collect():
        slope, intercept, mx, c0, c1, c2 = expected[r.g]
        assert np.isclose(r.slope, slope, rtol=1e-9)
        assert np.isclose(r.intercept, intercept, rtol=1e-9)
        assert np.isclose(r.mean_year, mx)
        assert np.isclose(r.c0, c0, rtol=1e-9)
        assert np.isclose(r.c1, c1, rtol=1e-7, atol=1e-9)
        assert np.isclose(r.c2, c2, rtol=1e-7, atol=1e-9)


def test_short_and_flat_series(spark):
    one = _series(spark, [10], group="one")
    two = _series(spark, [10, 20], group="two")
    flat = _series(spark, [7, 7, 7, 7], group="flat")
    fits = {r.g: r for r in fit_trends(one.unionByName(two).unionByName(flat), ["g"]).collect()}
    assert fits["one"].slope is None and fits["one"].c0 is None and fits["one"].linear_r2 is None
    assert fits["two"].slope == 10.0 and fits["two"].linear_r2 == 1.0 and fits["two"].c2 is None
    assert fits["flat"].linear_r2 == 1.0 and fits["flat"].polynomial_r2 == 1.0
    fc = forecast(fit_trends(two.drop("g"))).where(F.col("year") == 2026).collect()[0]
    assert fc.linear == 270 and fc.polynomial is None


def test_declining_series_can_predict_below_zero(spark):
    fc = forecast(fit_trends(_series(spark, [300, 200, 100]).drop("g"))).orderBy("year").collect()
    assert fc[-1].linear < 0


def test_published_growth_and_decade_totals(spark):
    from grantscope.operators.growth import yoy_growth
    from grantscope.plans.analytics import totals_by_decade

    series = _series(spark, YEARLY).drop("g")
    growth = {r.year: r for r in yoy_growth(series, []).collect()}
    assert growth[2000].growth_pct == 0.0 and growth[2000].trend == "Growth"
    assert round(growth[2001].growth_pct, 4) == 4.5292
    assert round(growth[2005].growth_pct, 4) == -13.0002 and growth[2005].trend == "Decline"
    assert round(growth[2008].growth_pct, 4) == 1.2471
    assert round(growth[2010].growth_pct, 4) == 27.3608
    decades = {r.label: r.patent_count for r in totals_by_decade(series).collect()}
    assert decades == {"2000s": 1827983, "2010s": 3148609, "2020s": 2217504}
    assert sum(YEARLY) == 7194096


def test_published_projection(spark):
    from grantscope.plans.analytics import project_growth

    # Published national count and supplied rate; a country without a rate is dropped.
    counts = spark.createDataFrame([("US", 3810610), ("ZZ", 5)], "country string, patent_count long")
    rates = spark.createDataFrame([("US", 2.1), ("XK", 10.3)], "country string, growth_rate double")
    rows = [tuple(r) for r in project_growth(counts, rates).collect()]
    assert rows == [("US", 3810610, 2.1, 4227885)]
