-- A full refresh over the source files and the earlier files that the source no longer has.
WITH source_files AS (FROM source_files UNION ALL FROM landed_files ANTI JOIN source_files USING (file_path))
FROM (${full_refresh})
