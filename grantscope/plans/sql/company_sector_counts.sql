-- uses: clean_patent_companies, clean_classifications
SELECT pc.company_id, c.wipo_sector, COUNT(*) AS patent_count
FROM clean_patent_companies pc JOIN clean_classifications c ON c.patent_id = pc.patent_id
WHERE c.wipo_sector IS NOT NULL
GROUP BY pc.company_id, c.wipo_sector
