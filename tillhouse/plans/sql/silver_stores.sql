SELECT * EXCLUDE (ingest_timestamp)
FROM (${clean_stores})
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_name, city, state, region, source_file) = 1
