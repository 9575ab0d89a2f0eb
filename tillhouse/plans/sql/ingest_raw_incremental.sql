SELECT file_path,
       CASE WHEN l.file_bytes IS NULL THEN 'new'
            WHEN s.file_bytes IS NULL THEN 'gone_at_source'
            WHEN s.file_bytes = l.file_bytes THEN 'unchanged'
            ELSE 'changed' END AS "action",
       octet_length(s.file_bytes) AS source_bytes,
       octet_length(l.file_bytes) AS landed_bytes,
       if("action" IN ('new', 'changed'), source_bytes, 0) AS copied_bytes
FROM (${placeable_files: source_files}) s FULL JOIN (${placeable_files: landed_files}) l USING (file_path)
