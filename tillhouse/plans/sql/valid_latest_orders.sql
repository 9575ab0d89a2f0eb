-- The latest state per grain, kept only if it is valid.
SELECT * EXCLUDE (source_file, ingest_timestamp),
       (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS order_amount,
       source_file
FROM (${clean_orders})
QUALIFY row_number() OVER (PARTITION BY $value ORDER BY ${order_preference}) = 1 AND quantity > 0 AND unit_price > 0
