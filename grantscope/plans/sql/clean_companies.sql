-- uses: missing_tokens, clean_patents, clean_locations
-- Each company's first named mention on a kept patent, with its location.
WITH m AS (
  SELECT line_no, patent_id,
    CASE WHEN assignee_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE assignee_id END AS company_id,
    CASE WHEN disambig_assignee_organization IN (SELECT tok FROM missing_tokens) THEN NULL
         ELSE disambig_assignee_organization END AS name,
    CASE WHEN assignee_type IN (SELECT tok FROM missing_tokens) THEN NULL ELSE assignee_type END AS type_text,
    CASE WHEN location_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE location_id END AS location_id
  FROM assignee_mentions
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY line_no) AS rn FROM m
  WHERE company_id IS NOT NULL AND name IS NOT NULL
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(type_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(type_text AS DOUBLE) END AS type_num
  FROM ranked WHERE rn = 1
)
SELECT t.company_id, t.name,
  CASE WHEN type_num = floor(type_num) AND type_num BETWEEN -2147483648 AND 2147483647
       THEN CAST(type_num AS INTEGER) END AS assignee_type,
  l.country, l.city
FROM typed t LEFT JOIN clean_locations l ON l.location_id = t.location_id
