-- uses: missing_tokens, clean_patents, clean_locations
WITH seen AS (
  SELECT m.inventor_id, p.year, l.country, COUNT(DISTINCT m.patent_id) AS patents
  FROM inventor_mentions m
  JOIN clean_patents p ON p.patent_id = m.patent_id
  JOIN clean_locations l ON l.location_id = m.location_id
  WHERE l.country IS NOT NULL AND m.inventor_id NOT IN (SELECT tok FROM missing_tokens)
  GROUP BY m.inventor_id, p.year, l.country
), home AS (
  SELECT inventor_id, year, country FROM seen
  QUALIFY row_number() OVER (PARTITION BY inventor_id, year ORDER BY patents DESC, country) = 1
), moves AS (
  SELECT lag(country) OVER (PARTITION BY inventor_id ORDER BY year) AS from_country, country AS to_country, year
  FROM home
)
SELECT from_country, to_country, year, COUNT(*) AS inventor_count
FROM moves WHERE from_country <> to_country
GROUP BY from_country, to_country, year
