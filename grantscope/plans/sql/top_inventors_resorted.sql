-- uses: top_inventors
SELECT inventor_id, full_name, patent_count,
  CAST(row_number() OVER (ORDER BY patent_count, inventor_id) AS INTEGER) AS bar_position
FROM (SELECT * FROM top_inventors ORDER BY patent_count DESC, inventor_id LIMIT 10)
