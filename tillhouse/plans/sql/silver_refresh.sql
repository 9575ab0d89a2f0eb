SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_feed) AS bronze_rows, count(*) AS silver_rows,
       count(*) - count(customer_id) AS null_id_rows, NULL::DECIMAL(38, 2) AS control_total,
       max(updated_date) AS latest_update
FROM (${silver_customers})
UNION ALL
SELECT 'products', (SELECT count(*) FROM product_feed), count(*), count(*) - count(product_id),
       ${total: price}, max(updated_date)
FROM (${silver_products})
UNION ALL
SELECT 'stores', (SELECT count(*) FROM store_feed), count(*), count(*) - count(store_id), NULL, NULL
FROM (${silver_stores})
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_feed), count(*), count(*) - count(order_id),
       ${total: order_amount}, max(updated_date)
FROM (${silver_orders})
