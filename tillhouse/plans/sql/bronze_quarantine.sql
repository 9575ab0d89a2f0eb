SELECT file_path, entity, if(len(fields) < len(expected), 'too_few_fields', 'too_many_fields') AS reason,
       len(fields)::INTEGER AS field_count, raw_line
FROM (${csv_lines})
WHERE NOT fits
UNION ALL SELECT file_path, entity, 'bad_header', NULL, NULL FROM (${csv_verdicts}) WHERE NOT accepted
UNION ALL SELECT file_path, entity, 'bad_json', NULL, NULL FROM (${json_files}) WHERE NOT accepted
