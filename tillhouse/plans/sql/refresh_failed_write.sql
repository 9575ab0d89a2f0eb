SELECT layer, table_name, unnest(['before', 'failed']) AS stage, row_count, distinct_keys, amount
FROM (WITH source_files AS (FROM landed_files) FROM (${table_figures}))
UNION ALL
SELECT layer, table_name, 'after', row_count, distinct_keys, amount
FROM (
    WITH source_files AS (FROM source_files UNION ALL FROM landed_files ANTI JOIN source_files USING (file_path))
    FROM (${table_figures})
)
