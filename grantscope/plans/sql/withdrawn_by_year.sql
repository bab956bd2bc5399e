-- uses: clean_patents
SELECT year, COUNT(*) AS patents, COUNT(*) FILTER (WHERE withdrawn = 1) AS withdrawn,
  100.0 * CAST(COUNT(*) FILTER (WHERE withdrawn = 1) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS withdrawn_pct
FROM clean_patents GROUP BY year
