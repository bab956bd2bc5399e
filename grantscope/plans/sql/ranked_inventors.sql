-- uses: inventor_patent_counts
WITH candidates AS (SELECT * FROM inventor_patent_counts WHERE patent_count > 5)
SELECT full_name, country, patent_count,
  1 + (SELECT COUNT(*) FROM candidates o WHERE o.patent_count > c.patent_count) AS global_rank,
  1 + (SELECT COUNT(DISTINCT o.patent_count) FROM candidates o WHERE o.patent_count > c.patent_count) AS dense_rank_position,
  1 + (SELECT COUNT(*) FROM candidates o
       WHERE o.patent_count > c.patent_count AND o.country IS NOT DISTINCT FROM c.country) AS country_rank
FROM candidates c
ORDER BY global_rank, inventor_id LIMIT 50
