-- uses: clean_patents, clean_classifications
SELECT c.wipo_sector, p.year, COUNT(*) AS patent_count
FROM clean_classifications c JOIN clean_patents p ON p.patent_id = c.patent_id
WHERE c.wipo_sector IS NOT NULL
GROUP BY c.wipo_sector, p.year
