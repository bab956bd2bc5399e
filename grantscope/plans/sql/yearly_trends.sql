-- uses: clean_patents
SELECT year, COUNT(*) AS patent_count, COUNT(DISTINCT patent_type) AS patent_types
FROM clean_patents WHERE year BETWEEN 2000 AND 2025 GROUP BY year ORDER BY year
