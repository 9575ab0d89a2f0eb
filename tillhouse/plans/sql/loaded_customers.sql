-- The bronze customers without their load time.
SELECT ${read_bigint: fields[1]} AS customer_id, fields[2] AS customer_name, fields[3] AS email, fields[4] AS city,
       fields[5] AS state, fields[6] AS signup_date, fields[7] AS updated_date, file_path AS source_file
FROM (${csv_lines})
WHERE entity = 'customers' AND fits
