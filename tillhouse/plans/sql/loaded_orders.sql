-- The bronze orders without their load time.
SELECT ${read_bigint: fields[1]} AS order_id, ${read_bigint: fields[2]} AS customer_id,
       ${read_bigint: fields[3]} AS product_id, ${read_bigint: fields[4]} AS store_id,
       fields[5] AS order_date, fields[6] AS quantity, fields[7] AS unit_price, fields[8] AS order_status,
       fields[9] AS updated_date, file_path AS source_file
FROM (${csv_lines})
WHERE entity = 'orders' AND fits
