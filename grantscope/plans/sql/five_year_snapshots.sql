-- uses: yearly_trends
SELECT year, patent_count FROM yearly_trends WHERE year % 5 = 0 ORDER BY year
