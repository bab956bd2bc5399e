-- uses: missing_tokens
WITH g AS (
  SELECT line_no, patent_id, patent_date, num_claims, withdrawn,
    patent_id IS NULL OR patent_id IN (SELECT tok FROM missing_tokens) AS m_id,
    patent_date IS NULL OR patent_date IN (SELECT tok FROM missing_tokens) AS m_date,
    num_claims IS NULL OR num_claims IN (SELECT tok FROM missing_tokens) AS m_claims,
    withdrawn IS NULL OR withdrawn IN (SELECT tok FROM missing_tokens) AS m_wd
  FROM patent_grants
)
SELECT line_no, patent_id, 'patent_id' AS column_name, patent_id AS value FROM g
WHERE NOT m_id AND length(patent_id) > 20
UNION ALL
SELECT line_no, patent_id, 'patent_date', patent_date FROM g
WHERE NOT m_date AND NOT coalesce(regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND year(try_cast(patent_date AS DATE)) BETWEEN 1678 AND 2261, false)
UNION ALL
SELECT line_no, patent_id, 'num_claims', num_claims FROM g
WHERE NOT m_claims AND NOT regexp_full_match(num_claims, '-?[0-9]+')
UNION ALL
SELECT line_no, patent_id, 'withdrawn', withdrawn FROM g
WHERE NOT m_wd AND withdrawn NOT IN ('0', '1')
