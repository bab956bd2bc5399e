-- uses: top_countries
SELECT t.country, t.patent_count, g.growth_rate,
  CAST(trunc(round(t.patent_count * pow(1.0 + g.growth_rate / 100.0, 5.0), 6)) AS BIGINT) AS predicted_2030
FROM top_countries t JOIN growth_rates g ON g.country = t.country
ORDER BY t.patent_count DESC, t.country
