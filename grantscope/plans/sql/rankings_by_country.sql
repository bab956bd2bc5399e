-- uses: ranked_inventors
SELECT * FROM ranked_inventors WHERE country = 'US'
