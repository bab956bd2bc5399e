-- uses: top_inventors, top_companies, top_countries, yearly_trends, sector_ranking, ranked_inventors
SELECT 'top_inventors' AS result, COUNT(*) AS row_count FROM top_inventors
UNION ALL SELECT 'top_companies', COUNT(*) FROM top_companies
UNION ALL SELECT 'top_countries', COUNT(*) FROM top_countries
UNION ALL SELECT 'yearly_trends', COUNT(*) FROM yearly_trends
UNION ALL SELECT 'sector_ranking', COUNT(*) FROM sector_ranking
UNION ALL SELECT 'ranked_inventors', COUNT(*) FROM ranked_inventors
