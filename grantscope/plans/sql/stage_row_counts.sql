-- uses: etl_end_to_end
SELECT 'read:patent_grants' AS stage, COUNT(*) AS row_count FROM patent_grants
UNION ALL SELECT 'read:patent_abstracts', COUNT(*) FROM patent_abstracts
UNION ALL SELECT 'read:patent_applications', COUNT(*) FROM patent_applications
UNION ALL SELECT 'read:locations', COUNT(*) FROM locations
UNION ALL SELECT 'read:inventor_mentions', COUNT(*) FROM inventor_mentions
UNION ALL SELECT 'read:assignee_mentions', COUNT(*) FROM assignee_mentions
UNION ALL SELECT 'read:cpc_entries', COUNT(*) FROM cpc_entries
UNION ALL SELECT 'read:wipo_entries', COUNT(*) FROM wipo_entries
UNION ALL SELECT 'written:' || table_name, row_count FROM etl_end_to_end
