count(*) AS row_count, count(DISTINCT $value) AS distinct_keys,
min($value)::VARCHAR AS min_key, max($value)::VARCHAR AS max_key
