-- uses: inventor_patent_counts
SELECT inventor_id, full_name, country, patent_count FROM inventor_patent_counts
ORDER BY patent_count DESC, inventor_id LIMIT 20
