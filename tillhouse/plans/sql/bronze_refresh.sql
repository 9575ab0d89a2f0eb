SELECT file_path AS source_file, f.entity, accepted,
       count(*) FILTER (fits) AS loaded_rows, count(*) FILTER (NOT fits) AS quarantined_lines
FROM (${csv_verdicts}) f LEFT JOIN (${csv_lines}) USING (file_path)
GROUP BY ALL
UNION ALL
SELECT file_path, entity, accepted, if(accepted, len(objects), 0), 0 FROM (${json_files})
