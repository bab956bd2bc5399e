-- uses: top_companies
WITH c AS (SELECT country, COUNT(*) AS company_count, CAST(SUM(patent_count) AS BIGINT) AS patent_sum
           FROM top_companies WHERE country IS NOT NULL GROUP BY country)
SELECT country, company_count, patent_sum,
  100.0 * CAST(patent_sum AS DOUBLE) / CAST(SUM(patent_sum) OVER () AS DOUBLE) AS share_pct
FROM c ORDER BY patent_sum DESC, country
