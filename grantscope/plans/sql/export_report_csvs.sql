-- uses: top_inventors, top_companies, top_countries, yearly_trends, sector_ranking
SELECT 'top_inventors.csv' AS file_name, COUNT(*) AS row_count FROM top_inventors
UNION ALL SELECT 'top_companies.csv', COUNT(*) FROM top_companies
UNION ALL SELECT 'country_trends.csv', COUNT(*) FROM top_countries
UNION ALL SELECT 'patent_trends.csv', COUNT(*) FROM yearly_trends
UNION ALL SELECT 'tech_sectors.csv', COUNT(*) FROM sector_ranking
