SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM order_feed) AS total_rows
FROM order_feed UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (order_id, customer_id, product_id, store_id))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM order_feed)
