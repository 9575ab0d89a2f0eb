-- Hides the rows loaded since the cutoff from the statement that follows.
WITH order_feed AS (FROM order_feed WHERE ingest_timestamp < TIMESTAMP '2026-07-01'),
     customer_feed AS (FROM customer_feed WHERE ingest_timestamp < TIMESTAMP '2026-07-01'),
     product_feed AS (FROM product_feed WHERE ingest_timestamp < TIMESTAMP '2026-07-01'),
     store_feed AS (FROM store_feed WHERE ingest_timestamp < TIMESTAMP '2026-07-01')
