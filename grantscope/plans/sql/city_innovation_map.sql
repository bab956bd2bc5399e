-- uses: clean_inventors, clean_patent_inventors
SELECT i.country, i.state, i.city,
  (SELECT COUNT(DISTINCT pi.patent_id) FROM clean_patent_inventors pi JOIN clean_inventors o USING (inventor_id)
   WHERE o.country = i.country AND o.city = i.city AND o.state IS NOT DISTINCT FROM i.state) AS patent_count,
  COUNT(*) AS inventor_count,
  AVG(CAST(i.latitude AS DOUBLE)) AS latitude, AVG(CAST(i.longitude AS DOUBLE)) AS longitude
FROM clean_inventors i
WHERE i.country IS NOT NULL AND i.city IS NOT NULL
GROUP BY i.country, i.state, i.city
