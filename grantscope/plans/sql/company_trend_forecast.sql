-- uses: company_yearly_trends
WITH p AS (SELECT company_id AS k, CAST(year AS DOUBLE) AS x, CAST(patent_count AS DOUBLE) AS y FROM company_yearly_trends),
m AS (SELECT k, avg(x) AS mx FROM p GROUP BY k),
c AS (SELECT p.k, p.x, x - m.mx AS u, (x - m.mx) * (x - m.mx) AS v, y FROM p JOIN m ON m.k IS NOT DISTINCT FROM p.k),
s AS (SELECT k, COUNT(DISTINCT x) AS n, avg(y) AS my, avg(v) AS mv, var_pop(u) AS suu, var_pop(v) AS svv,
             covar_pop(u, v) AS suv, covar_pop(u, y) AS suy, covar_pop(v, y) AS svy, var_pop(y) AS syy,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
      FROM c GROUP BY k),
b AS (SELECT s.*, m.mx,
        CASE WHEN n >= 3 THEN (suy * svv - svy * suv) / (suu * svv - suv * suv) END AS b1,
        CASE WHEN n >= 3 THEN (svy * suu - suy * suv) / (suu * svv - suv * suv) END AS b2
      FROM s JOIN m ON m.k IS NOT DISTINCT FROM s.k)
SELECT b.k AS company_id, CAST(t.y AS INTEGER) AS year,
  CASE WHEN n >= 2 THEN CAST(trunc(round(intercept + slope * t.y, 6)) AS BIGINT) END AS linear,
  CASE WHEN n >= 3 THEN CAST(trunc(round((my - b2 * mv) + b1 * (t.y - mx) + b2 * (t.y - mx) * (t.y - mx), 6))
                             AS BIGINT) END AS polynomial,
  CASE WHEN n >= 2 THEN CASE WHEN syy = 0 THEN 1.0 ELSE suy * suy / (suu * syy) END END AS linear_r2,
  CASE WHEN n >= 3 THEN CASE WHEN syy = 0 THEN 1.0 ELSE (b1 * suy + b2 * svy) / syy END END AS polynomial_r2
FROM b, range(2026, 2031) AS t(y)
