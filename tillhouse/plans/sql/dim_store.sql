SELECT sha256(store_id::VARCHAR) AS store_key, * EXCLUDE (source_file) FROM (${silver_stores})
