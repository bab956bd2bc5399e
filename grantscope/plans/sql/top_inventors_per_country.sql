-- uses: inventor_patent_counts
WITH r AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY patent_count DESC, inventor_id) AS INTEGER)
           AS position, inventor_id, full_name, patent_count
  FROM inventor_patent_counts WHERE country IS NOT NULL AND country <> ''
)
SELECT * FROM r WHERE position <= 20
