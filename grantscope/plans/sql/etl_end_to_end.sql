-- uses: clean_patents, clean_inventors, clean_companies, clean_patent_inventors, clean_patent_companies, clean_classifications
SELECT 'patents' AS table_name, COUNT(*) AS row_count FROM clean_patents
UNION ALL SELECT 'inventors', COUNT(*) FROM clean_inventors
UNION ALL SELECT 'companies', COUNT(*) FROM clean_companies
UNION ALL SELECT 'patent_inventors', COUNT(*) FROM clean_patent_inventors
UNION ALL SELECT 'patent_companies', COUNT(*) FROM clean_patent_companies
UNION ALL SELECT 'patent_classifications', COUNT(*) FROM clean_classifications
