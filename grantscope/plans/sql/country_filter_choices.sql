-- uses: ranked_inventors
SELECT 'All' AS country, CAST(1 AS INTEGER) AS position
UNION ALL
SELECT country, CAST(1 + row_number() OVER (ORDER BY country) AS INTEGER)
FROM (SELECT DISTINCT country FROM ranked_inventors WHERE country IS NOT NULL)
