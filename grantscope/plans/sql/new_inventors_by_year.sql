-- uses: clean_patents, clean_patent_inventors
WITH linked AS (
  SELECT pi.inventor_id, p.year FROM clean_patent_inventors pi JOIN clean_patents p ON p.patent_id = pi.patent_id
), firsts AS (SELECT inventor_id, MIN(year) AS year FROM linked GROUP BY inventor_id)
SELECT a.year, CAST(coalesce(f.n, 0) AS BIGINT) AS new_inventors, a.active_inventors
FROM (SELECT year, COUNT(DISTINCT inventor_id) AS active_inventors FROM linked GROUP BY year) a
LEFT JOIN (SELECT year, COUNT(*) AS n FROM firsts GROUP BY year) f ON f.year = a.year
