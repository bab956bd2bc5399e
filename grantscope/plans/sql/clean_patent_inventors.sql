-- uses: missing_tokens, clean_patents
-- One link per kept patent and inventor; the first mention sets the position.
WITH m AS (
  SELECT line_no, patent_id,
    CASE WHEN inventor_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE inventor_id END AS inventor_id,
    inventor_sequence
  FROM inventor_mentions
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patent_id, inventor_id ORDER BY line_no) AS rn FROM m
  WHERE inventor_id IS NOT NULL
)
SELECT patent_id, inventor_id,
  CASE WHEN regexp_full_match(inventor_sequence, '-?[0-9]+') THEN try_cast(inventor_sequence AS INTEGER) END
    AS inventor_sequence
FROM ranked WHERE rn = 1
