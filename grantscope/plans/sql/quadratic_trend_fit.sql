-- uses: yearly_trends
WITH p AS (SELECT CAST(year AS DOUBLE) AS x, CAST(patent_count AS DOUBLE) AS y FROM yearly_trends),
m AS (SELECT avg(x) AS mx FROM p),
c AS (SELECT x - m.mx AS u, (x - m.mx) * (x - m.mx) AS v, y FROM p, m),
s AS (SELECT COUNT(*) AS n, avg(y) AS my, avg(v) AS mv, var_pop(u) AS suu, var_pop(v) AS svv,
             covar_pop(u, v) AS suv, covar_pop(u, y) AS suy, covar_pop(v, y) AS svy, var_pop(y) AS syy FROM c),
b AS (SELECT *, (suy * svv - svy * suv) / (suu * svv - suv * suv) AS b1,
               (svy * suu - suy * suv) / (suu * svv - suv * suv) AS b2 FROM s)
SELECT (SELECT mx FROM m) AS mean_year,
  CASE WHEN n >= 3 THEN my - b2 * mv END AS c0,
  CASE WHEN n >= 3 THEN b1 END AS c1,
  CASE WHEN n >= 3 THEN b2 END AS c2,
  CASE WHEN n >= 3 THEN CASE WHEN syy = 0 THEN 1.0 ELSE (b1 * suy + b2 * svy) / syy END END AS r2
FROM b
