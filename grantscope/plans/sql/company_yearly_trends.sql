-- uses: clean_patents, clean_patent_companies
SELECT pc.company_id, p.year, COUNT(*) AS patent_count
FROM clean_patent_companies pc JOIN clean_patents p ON p.patent_id = pc.patent_id
GROUP BY pc.company_id, p.year
