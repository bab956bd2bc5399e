-- uses: clean_patents, clean_inventors, clean_patent_inventors
WITH c AS (
  SELECT DISTINCT pi.patent_id, i.country, p.year
  FROM clean_patent_inventors pi
  JOIN clean_inventors i ON i.inventor_id = pi.inventor_id
  JOIN clean_patents p ON p.patent_id = pi.patent_id
  WHERE i.country IS NOT NULL AND i.country <> ''
)
SELECT a.country AS country_a, b.country AS country_b, a.year, COUNT(*) AS patent_count
FROM c a JOIN c b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY a.country, b.country, a.year
