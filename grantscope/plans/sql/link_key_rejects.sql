-- uses: missing_tokens, clean_patents
WITH m AS (
  SELECT line_no, patent_id,
    CASE WHEN inventor_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE inventor_id END AS inventor_id,
    CASE WHEN inventor_sequence IN (SELECT tok FROM missing_tokens) THEN NULL ELSE inventor_sequence END
      AS inventor_sequence
  FROM inventor_mentions WHERE patent_id IN (SELECT patent_id FROM clean_patents)
), cand AS (
  SELECT patent_id, inventor_id, inventor_sequence, MIN(line_no) AS first_line FROM m
  GROUP BY patent_id, inventor_id, inventor_sequence
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patent_id, inventor_id ORDER BY first_line) AS rn FROM cand
)
SELECT patent_id, inventor_id, inventor_sequence,
  CASE WHEN inventor_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM ranked WHERE inventor_id IS NULL OR rn > 1
