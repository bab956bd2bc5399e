-- uses: yearly_trends
SELECT CASE WHEN COUNT(DISTINCT year) >= 2 THEN regr_slope(patent_count, year) END AS slope,
  CASE WHEN COUNT(DISTINCT year) >= 2 THEN regr_intercept(patent_count, year) END AS intercept,
  CASE WHEN COUNT(DISTINCT year) >= 2 THEN
    CASE WHEN var_pop(patent_count) = 0 THEN 1.0 ELSE regr_r2(patent_count, year) END END AS r2,
  COUNT(*) AS n_years
FROM yearly_trends
