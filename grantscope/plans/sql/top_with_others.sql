-- uses: top_countries
WITH r AS (SELECT country, patent_count, row_number() OVER (ORDER BY patent_count DESC, country) AS pos
           FROM top_countries),
s AS (SELECT pos, country, patent_count FROM r WHERE pos <= 5
      UNION ALL
      SELECT 6, 'Others', CAST(coalesce(SUM(patent_count), 0) AS BIGINT) FROM r WHERE pos > 5)
SELECT country, patent_count,
  CASE WHEN SUM(patent_count) OVER () = 0 THEN NULL
       ELSE 100.0 * CAST(patent_count AS DOUBLE) / CAST(SUM(patent_count) OVER () AS DOUBLE) END AS slice_pct
FROM s ORDER BY pos
