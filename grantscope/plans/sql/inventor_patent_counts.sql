-- uses: clean_inventors, clean_patent_inventors
SELECT i.inventor_id, i.full_name, i.country, COUNT(*) AS patent_count
FROM clean_inventors i JOIN clean_patent_inventors pi ON i.inventor_id = pi.inventor_id
GROUP BY i.inventor_id, i.full_name, i.country
