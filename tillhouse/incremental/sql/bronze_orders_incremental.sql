WITH before AS (WITH source_files AS (FROM landed_files) FROM (${bronze_refresh}) WHERE entity = 'orders'),
     offered AS (FROM (${bronze_refresh}) WHERE entity = 'orders')
SELECT source_file,
       CASE landing."action" WHEN 'new' THEN 'added' WHEN 'changed' THEN 'reloaded' ELSE 'kept' END AS "action",
       coalesce(before.loaded_rows, 0) AS rows_before,
       coalesce(offered.loaded_rows, before.loaded_rows) AS rows_after
FROM before
FULL JOIN offered USING (source_file)
JOIN (${ingest_raw_incremental}) landing ON landing.file_path = source_file
