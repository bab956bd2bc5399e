-- uses: yearly_trends, annotate_events, yoy_growth, top_inventors, top_companies, top_with_others, sector_ranking, decade_totals, trend_forecast, country_growth_projection
WITH inventors AS (SELECT * FROM top_inventors ORDER BY patent_count DESC, inventor_id LIMIT 10),
companies AS (SELECT * FROM top_companies ORDER BY patent_count DESC, company_id LIMIT 10),
marks AS (
  SELECT 'patent_trends_annotated' AS chart, 'patents' AS series, row_number() OVER (ORDER BY year) AS position,
         CAST(year AS VARCHAR) AS label, CAST(patent_count AS DOUBLE) AS value FROM yearly_trends
  UNION ALL SELECT 'patent_trends_annotated', 'events', row_number() OVER (ORDER BY year, label), label, patent_count
  FROM annotate_events
  UNION ALL SELECT 'growth_rate', 'growth', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR), growth_pct
  FROM yoy_growth
  UNION ALL SELECT 'top_inventors', 'patents', row_number() OVER (ORDER BY patent_count, inventor_id), full_name,
         patent_count FROM inventors
  UNION ALL SELECT 'top_companies', 'patents', row_number() OVER (ORDER BY patent_count, company_id), name, patent_count
  FROM companies
  UNION ALL SELECT 'country_share', 'patents',
         row_number() OVER (ORDER BY country = 'Others', patent_count DESC, country), country, patent_count
  FROM top_with_others
  UNION ALL SELECT 'tech_sectors', 'patents', row_number() OVER (ORDER BY sector_rank, wipo_sector), wipo_sector,
         patent_count FROM sector_ranking
  UNION ALL SELECT 'decade_comparison', 'patents', row_number() OVER (ORDER BY decade), label, patent_count
  FROM decade_totals
  UNION ALL SELECT 'ml_forecast', 'patents', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR), patent_count
  FROM yearly_trends
  UNION ALL SELECT 'ml_forecast', 'linear', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR), linear
  FROM trend_forecast
  UNION ALL SELECT 'ml_forecast', 'polynomial', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR), polynomial
  FROM trend_forecast
  UNION ALL SELECT 'country_growth_prediction', 'growth_rate', row_number() OVER (ORDER BY growth_rate, country), country,
         growth_rate FROM country_growth_projection
  UNION ALL SELECT 'country_growth_prediction', 'predicted_2030', row_number() OVER (ORDER BY predicted_2030, country),
         country, predicted_2030 FROM country_growth_projection
)
SELECT chart, series, CAST(position AS INTEGER) AS position, label, value FROM marks
