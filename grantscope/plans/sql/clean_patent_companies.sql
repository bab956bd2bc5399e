-- uses: missing_tokens, clean_patents
-- One link per kept patent and named company; positions are not renumbered.
WITH m AS (
  SELECT line_no, patent_id,
    CASE WHEN assignee_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE assignee_id END AS company_id,
    CASE WHEN disambig_assignee_organization IN (SELECT tok FROM missing_tokens) THEN NULL
         ELSE disambig_assignee_organization END AS name,
    assignee_sequence
  FROM assignee_mentions
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patent_id, company_id ORDER BY line_no) AS rn FROM m
  WHERE company_id IS NOT NULL AND name IS NOT NULL
)
SELECT patent_id, company_id,
  CASE WHEN regexp_full_match(assignee_sequence, '-?[0-9]+') THEN try_cast(assignee_sequence AS INTEGER) END
    AS assignee_sequence
FROM ranked WHERE rn = 1
