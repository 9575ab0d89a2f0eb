-- The bronze stores without their load time.
SELECT ${read_bigint: fields[1]} AS store_id, fields[2] AS store_name, fields[3] AS city, fields[4] AS state,
       fields[5] AS region, file_path AS source_file
FROM (${csv_lines})
WHERE entity = 'stores' AND fits
