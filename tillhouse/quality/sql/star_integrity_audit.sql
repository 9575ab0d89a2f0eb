WITH facts AS MATERIALIZED (${fact_sales})
SELECT 'dim_customer' AS dimension, * FROM (${earlier_feeds}, members AS (${dim_customer}) ${key_audit: customer_key})
UNION ALL SELECT 'dim_product', * FROM (${earlier_feeds}, members AS (${dim_product}) ${key_audit: product_key})
UNION ALL SELECT 'dim_store', * FROM (${earlier_feeds}, members AS (${dim_store}) ${key_audit: store_key})
UNION ALL SELECT 'dim_date', * FROM (${earlier_feeds}, members AS (${dim_date}) ${key_audit: date_key})
