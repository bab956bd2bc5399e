-- uses: clean_patents, clean_inventors, clean_patent_inventors
WITH cc AS (
  SELECT i.country, COUNT(DISTINCT pi.patent_id) AS patent_count
  FROM clean_inventors i JOIN clean_patent_inventors pi ON i.inventor_id = pi.inventor_id
  WHERE i.country IS NOT NULL AND i.country <> ''
  GROUP BY i.country
), total AS (SELECT COUNT(*) AS n FROM clean_patents)
SELECT country, patent_count,
  CAST((patent_count * 20000 + total.n) // (2 * total.n) AS DOUBLE) / 100.0 AS share_pct
FROM cc, total
ORDER BY patent_count DESC, country LIMIT 20
