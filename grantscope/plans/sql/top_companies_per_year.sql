-- uses: company_yearly_trends, clean_companies
WITH r AS (
  SELECT t.year, CAST(row_number() OVER (PARTITION BY t.year ORDER BY t.patent_count DESC, t.company_id) AS INTEGER)
           AS position, t.company_id, c.name, t.patent_count
  FROM company_yearly_trends t JOIN clean_companies c ON c.company_id = t.company_id
)
SELECT * FROM r WHERE position <= 20
