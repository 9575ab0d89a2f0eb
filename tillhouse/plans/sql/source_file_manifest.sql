SELECT file_path, entity, octet_length(file_bytes) AS size_bytes,
       count(*) OVER same_content AS same_content_files,
       nullif(min(file_path) OVER same_content, file_path) AS duplicate_of
FROM (${files_by_entity})
WINDOW same_content AS (PARTITION BY file_bytes)
