-- uses: company_patent_counts
SELECT company_id, name, country, patent_count,
  RANK() OVER (PARTITION BY country ORDER BY patent_count DESC) AS country_rank
FROM company_patent_counts
