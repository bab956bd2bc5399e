WITH ids AS (SELECT DISTINCT patent_id FROM patent_grants),
s AS (
  SELECT 'patent_abstracts' AS table_name, patent_id FROM patent_abstracts
  UNION ALL SELECT 'patent_applications', patent_id FROM patent_applications
  UNION ALL SELECT 'inventor_mentions', patent_id FROM inventor_mentions
  UNION ALL SELECT 'assignee_mentions', patent_id FROM assignee_mentions
  UNION ALL SELECT 'cpc_entries', regexp_replace(patent_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') FROM cpc_entries
  UNION ALL SELECT 'wipo_entries', regexp_replace(patent_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') FROM wipo_entries
)
SELECT table_name, COUNT(*) FILTER (WHERE patent_id IS NULL OR patent_id NOT IN (SELECT patent_id FROM ids))
         AS orphan_rows, COUNT(*) AS total_rows
FROM s GROUP BY table_name
