-- uses: company_yearly_trends
WITH l AS (SELECT company_id, year, patent_count,
             lag(patent_count) OVER (PARTITION BY company_id ORDER BY year) AS prev FROM company_yearly_trends),
g AS (SELECT company_id, year, patent_count,
        CASE WHEN prev IS NULL THEN 0.0 ELSE 100.0 * (CAST(patent_count AS DOUBLE) / prev - 1.0) END AS growth_pct
      FROM l)
SELECT company_id, year, patent_count, growth_pct,
  CASE WHEN growth_pct >= 0 THEN 'Growth' ELSE 'Decline' END AS trend
FROM g
