-- uses: company_patent_counts
WITH f AS (SELECT company_id, name, patent_count FROM company_patent_counts
           ORDER BY patent_count DESC, company_id LIMIT 10)
SELECT company_id, name, patent_count,
  CAST(row_number() OVER (ORDER BY patent_count, company_id) AS INTEGER) AS bar_position
FROM f ORDER BY bar_position
