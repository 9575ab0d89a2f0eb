SELECT file_path,
       octet_length(coalesce(s.file_bytes, l.file_bytes)) AS size_bytes,
       sha256(coalesce(s.file_bytes, l.file_bytes)) AS sha256,
       s.file_bytes IS NOT NULL AS in_source
FROM (${placeable_files: source_files}) s FULL JOIN (${placeable_files: landed_files}) l USING (file_path)
