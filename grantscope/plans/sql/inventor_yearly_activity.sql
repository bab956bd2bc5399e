-- uses: clean_patents, clean_inventors, clean_patent_inventors
SELECT i.inventor_id, i.full_name, p.year, COUNT(*) AS patent_count
FROM clean_patent_inventors pi
JOIN clean_inventors i ON i.inventor_id = pi.inventor_id
JOIN clean_patents p ON p.patent_id = pi.patent_id
GROUP BY i.inventor_id, i.full_name, p.year
