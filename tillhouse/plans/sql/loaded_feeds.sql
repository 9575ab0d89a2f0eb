-- Puts the records of the source files in the place of the feeds, for the statement that follows.
WITH order_feed AS MATERIALIZED (SELECT *, NULL AS ingest_timestamp FROM (${loaded_orders})),
     customer_feed AS MATERIALIZED (SELECT *, NULL AS ingest_timestamp FROM (${loaded_customers})),
     product_feed AS MATERIALIZED (SELECT *, NULL AS ingest_timestamp FROM (${loaded_products})),
     store_feed AS MATERIALIZED (SELECT *, NULL AS ingest_timestamp FROM (${loaded_stores}))
