-- uses: clean_patents, clean_patent_inventors
WITH sizes AS (SELECT patent_id, COUNT(*) AS n FROM clean_patent_inventors GROUP BY patent_id)
SELECT p.year, CAST(coalesce(s.n, 0) AS INTEGER) AS team_size, COUNT(*) AS patent_count
FROM clean_patents p LEFT JOIN sizes s ON s.patent_id = p.patent_id
GROUP BY p.year, CAST(coalesce(s.n, 0) AS INTEGER)
