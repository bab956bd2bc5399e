-- uses: clean_patents
SELECT year, patent_type, COUNT(*) AS patents, COUNT(num_claims) AS patents_with_claims,
  CAST(SUM(num_claims) AS BIGINT) AS total_claims, AVG(num_claims) AS mean_claims
FROM clean_patents WHERE patent_type IS NOT NULL
GROUP BY year, patent_type
