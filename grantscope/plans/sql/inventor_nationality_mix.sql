-- uses: top_inventors
WITH c AS (SELECT country, COUNT(*) AS inventor_count FROM top_inventors
           WHERE country IS NOT NULL GROUP BY country)
SELECT country, inventor_count,
  100.0 * CAST(inventor_count AS DOUBLE) / CAST(SUM(inventor_count) OVER () AS DOUBLE) AS pct
FROM c ORDER BY inventor_count DESC, country
