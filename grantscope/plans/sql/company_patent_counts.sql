-- uses: clean_companies, clean_patent_companies
SELECT c.company_id, c.name, c.country, COUNT(*) AS patent_count
FROM clean_companies c JOIN clean_patent_companies pc ON c.company_id = pc.company_id
GROUP BY c.company_id, c.name, c.country
