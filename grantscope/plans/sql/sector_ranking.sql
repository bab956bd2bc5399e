-- uses: clean_classifications
WITH sc AS (
  SELECT wipo_sector, COUNT(*) AS patent_count FROM clean_classifications
  WHERE wipo_sector IS NOT NULL GROUP BY wipo_sector
)
SELECT wipo_sector, patent_count, RANK() OVER (ORDER BY patent_count DESC) AS sector_rank
FROM sc ORDER BY sector_rank, wipo_sector
