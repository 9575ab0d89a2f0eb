SELECT order_id, customer_id, product_id, store_id,
       ${read_time: order_date} AS order_date,
       ${read_int: quantity} AS quantity,
       ${read_price: unit_price} AS unit_price,
       ${title_cased: order_status} AS order_status,
       ${read_time: updated_date} AS updated_date,
       source_file,
       ingest_timestamp
FROM order_feed
