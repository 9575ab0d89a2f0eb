SELECT file_path, entity, objects,
       objects IS NOT NULL AND len(list_filter(objects, lambda item: coalesce(json_type(item), '') <> 'OBJECT')) = 0
           AS accepted
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS objects
    FROM (SELECT *, try_cast(try(decode(file_bytes)) AS JSON) AS document FROM (${files_by_entity}))
    WHERE entity = 'products'
)
