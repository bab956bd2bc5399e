-- uses: clean_patents, clean_classifications
SELECT c.cpc_section, p.year, COUNT(*) AS patent_count
FROM clean_classifications c JOIN clean_patents p ON p.patent_id = c.patent_id
GROUP BY c.cpc_section, p.year
