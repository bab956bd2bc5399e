-- uses: yearly_trends
SELECT CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade,
       CAST(CAST(floor(year / 10.0) * 10 AS INTEGER) AS VARCHAR) || 's' AS label,
       CAST(SUM(patent_count) AS BIGINT) AS patent_count
FROM yearly_trends GROUP BY 1, 2 ORDER BY 1
