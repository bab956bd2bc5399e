-- uses: clean_patents, clean_inventors, clean_patent_inventors, clean_companies, clean_patent_companies
WITH lead_inventors AS (
  SELECT patent_id, full_name AS inventor_name, country AS inventor_country
  FROM clean_patent_inventors JOIN clean_inventors USING (inventor_id) WHERE inventor_sequence = 0
), lead_companies AS (
  SELECT patent_id, name AS company_name, country AS company_country
  FROM clean_patent_companies JOIN clean_companies USING (company_id) WHERE assignee_sequence = 0
)
SELECT patent_id, title, year, inventor_name, inventor_country, company_name, company_country
FROM lead_inventors JOIN lead_companies USING (patent_id) JOIN clean_patents USING (patent_id)
