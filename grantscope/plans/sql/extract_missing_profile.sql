-- uses: missing_tokens
WITH v AS (
  SELECT 'patent_grants' AS table_name, unnest(['patent_id', 'patent_type', 'patent_date', 'patent_title', 'wipo_kind', 'num_claims', 'withdrawn']) AS column_name,
         unnest([patent_id, patent_type, patent_date, patent_title, wipo_kind, num_claims, withdrawn]) AS value
  FROM patent_grants
  UNION ALL
  SELECT 'patent_abstracts' AS table_name, unnest(['patent_id', 'patent_abstract']) AS column_name,
         unnest([patent_id, patent_abstract]) AS value
  FROM patent_abstracts
  UNION ALL
  SELECT 'patent_applications' AS table_name, unnest(['application_id', 'patent_id', 'patent_application_type', 'filing_date', 'series_code']) AS column_name,
         unnest([application_id, patent_id, patent_application_type, filing_date, series_code]) AS value
  FROM patent_applications
  UNION ALL
  SELECT 'locations' AS table_name, unnest(['location_id', 'disambig_city', 'disambig_state', 'disambig_country', 'latitude', 'longitude', 'county_fips']) AS column_name,
         unnest([location_id, disambig_city, disambig_state, disambig_country, latitude, longitude, county_fips]) AS value
  FROM locations
  UNION ALL
  SELECT 'inventor_mentions' AS table_name, unnest(['patent_id', 'inventor_sequence', 'inventor_id', 'disambig_inventor_name_first', 'disambig_inventor_name_last', 'gender_code', 'location_id']) AS column_name,
         unnest([patent_id, inventor_sequence, inventor_id, disambig_inventor_name_first, disambig_inventor_name_last, gender_code, location_id]) AS value
  FROM inventor_mentions
  UNION ALL
  SELECT 'assignee_mentions' AS table_name, unnest(['patent_id', 'assignee_sequence', 'assignee_id', 'disambig_assignee_individual_name_first', 'disambig_assignee_individual_name_last', 'disambig_assignee_organization', 'assignee_type', 'location_id']) AS column_name,
         unnest([patent_id, assignee_sequence, assignee_id, disambig_assignee_individual_name_first, disambig_assignee_individual_name_last, disambig_assignee_organization, assignee_type, location_id]) AS value
  FROM assignee_mentions
  UNION ALL
  SELECT 'cpc_entries' AS table_name, unnest(['patent_id', 'cpc_sequence', 'cpc_section', 'cpc_class', 'cpc_subclass', 'cpc_group', 'cpc_type']) AS column_name,
         unnest([patent_id, cpc_sequence, cpc_section, cpc_class, cpc_subclass, cpc_group, cpc_type]) AS value
  FROM cpc_entries
  UNION ALL
  SELECT 'wipo_entries' AS table_name, unnest(['patent_id', 'wipo_field_sequence', 'wipo_field_id', 'wipo_sector_title', 'wipo_field_title']) AS column_name,
         unnest([patent_id, wipo_field_sequence, wipo_field_id, wipo_sector_title, wipo_field_title]) AS value
  FROM wipo_entries
), m AS (
  SELECT table_name, column_name, value,
    value IS NULL OR value IN (SELECT tok FROM missing_tokens) AS is_missing FROM v
)
SELECT table_name, column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE is_missing) AS missing,
  COUNT(DISTINCT CASE WHEN NOT is_missing THEN value END) AS distinct_values
FROM m GROUP BY table_name, column_name
