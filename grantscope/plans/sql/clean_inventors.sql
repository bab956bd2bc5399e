-- uses: missing_tokens, clean_patents, clean_locations
-- Each inventor's first mention on a kept patent, with its location and full name.
WITH m AS (
  SELECT line_no, patent_id,
    CASE WHEN inventor_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE inventor_id END AS inventor_id,
    CASE WHEN disambig_inventor_name_first IN (SELECT tok FROM missing_tokens) THEN NULL
         ELSE disambig_inventor_name_first END AS first_name,
    CASE WHEN disambig_inventor_name_last IN (SELECT tok FROM missing_tokens) THEN NULL
         ELSE disambig_inventor_name_last END AS last_name,
    CASE WHEN location_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE location_id END AS location_id
  FROM inventor_mentions
  WHERE patent_id IN (SELECT patent_id FROM clean_patents)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) AS rn FROM m
  WHERE inventor_id IS NOT NULL
)
SELECT r.inventor_id, r.first_name, r.last_name,
  NULLIF(regexp_replace(coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, ''),
                        '^\s+|\s+$', '', 'g'), '') AS full_name,
  l.country, l.city, l.state, l.latitude, l.longitude
FROM ranked r LEFT JOIN clean_locations l ON l.location_id = r.location_id
WHERE r.rn = 1
