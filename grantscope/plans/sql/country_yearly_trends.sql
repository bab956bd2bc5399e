-- uses: clean_patents, clean_inventors, clean_patent_inventors
SELECT i.country, p.year, COUNT(DISTINCT pi.patent_id) AS patent_count
FROM clean_patent_inventors pi
JOIN clean_inventors i ON i.inventor_id = pi.inventor_id
JOIN clean_patents p ON p.patent_id = pi.patent_id
WHERE i.country IS NOT NULL AND i.country <> ''
GROUP BY i.country, p.year
