-- uses: clean_patent_companies, clean_classifications, clean_companies
WITH counts AS (
  SELECT c.cpc_class, pc.company_id, COUNT(*) AS patent_count
  FROM clean_patent_companies pc JOIN clean_classifications c ON c.patent_id = pc.patent_id
  WHERE c.cpc_class IS NOT NULL
  GROUP BY c.cpc_class, pc.company_id
), ranked AS (
  SELECT cpc_class, CAST(row_number() OVER (PARTITION BY cpc_class ORDER BY patent_count DESC, company_id)
                         AS INTEGER) AS position, company_id, patent_count
  FROM counts
)
SELECT r.cpc_class, r.position, r.company_id, co.name, r.patent_count
FROM ranked r JOIN clean_companies co ON co.company_id = r.company_id
WHERE r.position <= 20
