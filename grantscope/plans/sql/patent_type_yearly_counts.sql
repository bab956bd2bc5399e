-- uses: clean_patents
SELECT year, patent_type, COUNT(*) AS patent_count FROM clean_patents
WHERE year BETWEEN 2000 AND 2025 AND patent_type IS NOT NULL
GROUP BY year, patent_type
