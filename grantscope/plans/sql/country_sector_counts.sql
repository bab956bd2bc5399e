-- uses: clean_inventors, clean_patent_inventors, clean_classifications
WITH ps AS (
  SELECT DISTINCT i.country, c.wipo_sector, pi.patent_id
  FROM clean_patent_inventors pi
  JOIN clean_inventors i ON i.inventor_id = pi.inventor_id
  JOIN clean_classifications c ON c.patent_id = pi.patent_id
  WHERE i.country IS NOT NULL AND i.country <> '' AND c.wipo_sector IS NOT NULL
), cs AS (SELECT country, wipo_sector, COUNT(*) AS patent_count FROM ps GROUP BY country, wipo_sector),
ct AS (SELECT country, COUNT(DISTINCT patent_id) AS n FROM ps GROUP BY country)
SELECT cs.country, cs.wipo_sector, cs.patent_count,
  100.0 * CAST(cs.patent_count AS DOUBLE) / CAST(ct.n AS DOUBLE) AS country_share_pct
FROM cs JOIN ct ON ct.country = cs.country
