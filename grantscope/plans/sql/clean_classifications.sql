-- uses: missing_tokens, clean_patents
-- Each kept patent's first inventional CPC row joined to its first WIPO row.
WITH c AS (
  SELECT line_no, regexp_replace(patent_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS patent_id,
    CASE WHEN cpc_section IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cpc_section END AS cpc_section,
    CASE WHEN cpc_class IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cpc_class END AS cpc_class,
    CASE WHEN cpc_subclass IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cpc_subclass END AS cpc_subclass,
    CASE WHEN cpc_group IN (SELECT tok FROM missing_tokens) THEN NULL ELSE cpc_group END AS cpc_group,
    cpc_type
  FROM cpc_entries WHERE cpc_type = 'inventional'
), c1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn FROM c)
  WHERE rn = 1 AND patent_id IN (SELECT patent_id FROM clean_patents)
), w AS (
  SELECT line_no, regexp_replace(patent_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS patent_id,
    CASE WHEN regexp_full_match(wipo_field_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(wipo_field_id AS DOUBLE) END AS wipo_field_id,
    CASE WHEN wipo_sector_title IN (SELECT tok FROM missing_tokens) THEN NULL ELSE wipo_sector_title END
      AS wipo_sector,
    CASE WHEN wipo_field_title IN (SELECT tok FROM missing_tokens) THEN NULL ELSE wipo_field_title END
      AS wipo_field
  FROM wipo_entries
), w1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn FROM w)
  WHERE rn = 1
)
SELECT c1.patent_id, c1.cpc_section, c1.cpc_class, c1.cpc_subclass, c1.cpc_group, c1.cpc_type,
       w1.wipo_field_id, w1.wipo_sector, w1.wipo_field
FROM c1 LEFT JOIN w1 ON w1.patent_id = c1.patent_id
WHERE c1.cpc_group IS NOT NULL
