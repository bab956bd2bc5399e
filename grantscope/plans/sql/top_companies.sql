-- uses: company_patent_counts
SELECT company_id, name, country, patent_count FROM company_patent_counts
ORDER BY patent_count DESC, company_id LIMIT 20
