-- uses: clean_patents, clean_inventors, clean_companies, top_inventors, top_countries
SELECT (SELECT COUNT(*) FROM clean_patents) AS total_patents,
  (SELECT COUNT(*) FROM clean_inventors) AS total_inventors,
  (SELECT COUNT(*) FROM clean_companies) AS total_companies,
  (SELECT full_name FROM top_inventors ORDER BY patent_count DESC, inventor_id LIMIT 1) AS top_inventor_name,
  (SELECT patent_count FROM top_inventors ORDER BY patent_count DESC, inventor_id LIMIT 1) AS top_inventor_patents,
  (SELECT country FROM top_countries ORDER BY patent_count DESC, country LIMIT 1) AS top_country,
  (SELECT share_pct FROM top_countries ORDER BY patent_count DESC, country LIMIT 1) AS top_country_share_pct
