SELECT file_path, entity,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN accepted THEN 'ok'
            WHEN len(missing) = 0 AND len(names) = len(expected) THEN 'reordered'
            WHEN missing = expected THEN 'no_header'
            ELSE 'changed_columns' END AS verdict,
       len(names)::INTEGER AS header_fields,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(list_filter(names, lambda name: NOT list_contains(lowered, name)))::INTEGER AS unexpected_fields
FROM (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(names, lower(name))) AS missing,
           list_transform(expected, lambda name: lower(name)) AS lowered
    FROM (${csv_verdicts})
)
