-- uses: yearly_trends, clean_inventors, clean_companies, top_inventors, top_companies, top_countries, sector_ranking, linear_trend_fit, quadratic_trend_fit, trend_forecast
SELECT 'Patent Grant Summary' AS title, '2000-2025' AS period,
  (SELECT CAST(coalesce(SUM(patent_count), 0) AS BIGINT) FROM yearly_trends) AS total_patents,
  (SELECT COUNT(*) FROM clean_inventors) AS total_inventors,
  (SELECT COUNT(*) FROM clean_companies) AS total_companies,
  ['descriptive', 'diagnostic', 'predictive'] AS analytics_types,
  (SELECT coalesce(list({'rank': CAST(rn AS INTEGER), 'name': full_name, 'country': country,
                         'patents': patent_count} ORDER BY rn), [])
   FROM (SELECT *, row_number() OVER (ORDER BY patent_count DESC, inventor_id) AS rn FROM top_inventors)
   WHERE rn <= 10) AS top_inventors,
  (SELECT coalesce(list({'rank': CAST(rn AS INTEGER), 'name': name, 'country': country,
                         'patents': patent_count} ORDER BY rn), [])
   FROM (SELECT *, row_number() OVER (ORDER BY patent_count DESC, company_id) AS rn FROM top_companies)
   WHERE rn <= 10) AS top_companies,
  (SELECT coalesce(list({'country': country, 'patents': patent_count, 'share_pct': share_pct} ORDER BY rn), [])
   FROM (SELECT *, row_number() OVER (ORDER BY patent_count DESC, country) AS rn FROM top_countries)
   WHERE rn <= 10) AS top_countries,
  (SELECT coalesce(list({'sector': wipo_sector, 'patents': patent_count, 'rank': sector_rank}
                        ORDER BY sector_rank, wipo_sector), [])
   FROM sector_ranking) AS technology_sectors,
  (SELECT coalesce(list({'year': year, 'patents': patent_count} ORDER BY year), []) FROM yearly_trends)
    AS yearly_trends,
  {'linear_r2': (SELECT round_even(r2, 4) FROM linear_trend_fit),
   'polynomial_r2': (SELECT round_even(r2, 4) FROM quadratic_trend_fit),
   'predictions': (SELECT coalesce(list({'year': year, 'linear': linear, 'polynomial': polynomial}
                                        ORDER BY year), []) FROM trend_forecast)} AS ml_forecast
