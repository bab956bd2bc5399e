-- uses: clean_inventors, clean_companies
SELECT 'inventors' AS table_name, inventor_id AS id, full_name AS name, country, city FROM clean_inventors
UNION ALL
SELECT 'companies', company_id, name, country, city FROM clean_companies
