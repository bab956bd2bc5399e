-- uses: missing_tokens
-- Kept patents: every grant line paired with every abstract and application line
-- of its id; pairings dated 2000-2025; the first pairing per id; dropped without
-- an id or title.
WITH g AS (
  SELECT line_no,
    CASE WHEN patent_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE patent_id END AS patent_id,
    CASE WHEN patent_title IN (SELECT tok FROM missing_tokens) THEN NULL ELSE patent_title END AS title,
    CASE WHEN patent_type IN (SELECT tok FROM missing_tokens) THEN NULL ELSE patent_type END AS patent_type,
    CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(patent_date AS DATE) END AS d0,
    CASE WHEN regexp_full_match(num_claims, '-?[0-9]+') THEN try_cast(num_claims AS INTEGER) END AS num_claims,
    CASE WHEN withdrawn IN ('0', '1') THEN CAST(withdrawn AS TINYINT) END AS withdrawn
  FROM patent_grants
), g2 AS (
  SELECT *, CASE WHEN year(d0) BETWEEN 1678 AND 2261 THEN d0 END AS grant_date FROM g
), a AS (
  SELECT line_no AS a_ln, patent_id,
    CASE WHEN patent_abstract IN (SELECT tok FROM missing_tokens) THEN NULL ELSE patent_abstract END AS abstract
  FROM patent_abstracts
), ap AS (
  SELECT line_no AS ap_ln, patent_id, fd0,
    CASE WHEN year(fd0) BETWEEN 1678 AND 2261 THEN fd0 END AS filing_date
  FROM (SELECT line_no, patent_id,
          CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_cast(filing_date AS DATE) END AS fd0
        FROM patent_applications)
), pairs AS (
  SELECT g2.*, a.a_ln, a.abstract, ap.ap_ln, ap.filing_date
  FROM g2
  LEFT JOIN a ON a.patent_id = g2.patent_id
  LEFT JOIN ap ON ap.patent_id = g2.patent_id
  WHERE year(g2.grant_date) BETWEEN 2000 AND 2025
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no, a_ln, ap_ln) AS rn FROM pairs
)
SELECT patent_id, title, abstract, filing_date, grant_date, CAST(year(grant_date) AS INTEGER) AS year,
       patent_type, num_claims, withdrawn
FROM ranked
WHERE rn = 1 AND patent_id IS NOT NULL AND title IS NOT NULL
