-- uses: yearly_trends
SELECT m.year, m.label, y.patent_count
FROM year_milestones m JOIN yearly_trends y ON y.year = m.year ORDER BY m.year, m.label
