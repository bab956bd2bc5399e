-- uses: linear_trend_fit, quadratic_trend_fit
SELECT CAST(t.y AS INTEGER) AS year,
  CAST(trunc(round(l.intercept + l.slope * t.y, 6)) AS BIGINT) AS linear,
  CAST(trunc(round(qf.c0 + qf.c1 * (t.y - qf.mean_year) + qf.c2 * (t.y - qf.mean_year) * (t.y - qf.mean_year), 6))
       AS BIGINT) AS polynomial
FROM range(2026, 2031) AS t(y), linear_trend_fit l, quadratic_trend_fit qf
ORDER BY year
