SELECT order_id, customer_id, product_id, store_id, order_date, quantity, unit_price, order_status, updated_date,
       first(f.source_file ORDER BY f.ingest_timestamp, f.source_file) AS source_file,
       min(f.ingest_timestamp) AS ingest_timestamp,
       max(f.ingest_timestamp) AS last_ingest_timestamp,
       count(*) AS copies
FROM order_feed f
GROUP BY ALL
