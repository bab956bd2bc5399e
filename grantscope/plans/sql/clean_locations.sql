-- uses: missing_tokens
-- One row per location id: the values of its first line.
WITH l AS (
  SELECT line_no,
    CASE WHEN location_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE location_id END AS location_id,
    CASE WHEN disambig_city IN (SELECT tok FROM missing_tokens) THEN NULL ELSE disambig_city END AS city,
    CASE WHEN disambig_state IN (SELECT tok FROM missing_tokens) THEN NULL ELSE disambig_state END AS state,
    CASE WHEN disambig_country IN (SELECT tok FROM missing_tokens) THEN NULL ELSE disambig_country END AS country,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(CAST(latitude AS DOUBLE) AS FLOAT) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(CAST(longitude AS DOUBLE) AS FLOAT) END AS longitude
  FROM locations
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY line_no) AS rn FROM l
  WHERE location_id IS NOT NULL
)
SELECT location_id, city, state, country, latitude, longitude FROM ranked WHERE rn = 1
