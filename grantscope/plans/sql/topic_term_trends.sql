-- uses: clean_patents
WITH words AS (
  SELECT DISTINCT patent_id, year,
    lower(unnest(regexp_extract_all(title || ' ' || coalesce(abstract, ''), '[\p{L}\p{M}\p{Nd}]+'))) AS term
  FROM clean_patents
)
SELECT term, year, COUNT(*) AS patent_count,
  100.0 * COUNT(*) / (SELECT COUNT(*) FROM clean_patents p WHERE p.year = words.year) AS share_pct
FROM words GROUP BY term, year
