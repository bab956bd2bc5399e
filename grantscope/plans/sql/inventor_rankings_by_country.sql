-- uses: inventor_patent_counts
SELECT inventor_id, full_name, country, patent_count,
  RANK() OVER (ORDER BY patent_count DESC) AS global_rank,
  RANK() OVER (PARTITION BY country ORDER BY patent_count DESC) AS country_rank
FROM inventor_patent_counts
