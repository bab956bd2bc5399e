-- uses: sector_ranking
SELECT wipo_sector, patent_count, sector_rank,
  100.0 * CAST(patent_count AS DOUBLE) / CAST(SUM(patent_count) OVER () AS DOUBLE) AS share_pct
FROM sector_ranking ORDER BY sector_rank, wipo_sector
