WITH delivered AS (
    SELECT 'order_feed' AS feed, source_file, count(*) AS delivered_rows FROM order_feed GROUP BY ALL
    UNION ALL SELECT 'customer_feed', source_file, count(*) FROM customer_feed GROUP BY ALL
    UNION ALL SELECT 'product_feed', source_file, count(*) FROM product_feed GROUP BY ALL
    UNION ALL SELECT 'store_feed', source_file, count(*) FROM store_feed GROUP BY ALL
), in_silver AS (
    SELECT 'order_feed' AS feed, source_file, order_amount FROM (${silver_orders})
    UNION ALL SELECT 'customer_feed', source_file, NULL FROM (${silver_customers})
    UNION ALL SELECT 'product_feed', source_file, NULL FROM (${silver_products})
    UNION ALL SELECT 'store_feed', source_file, NULL FROM (${silver_stores})
), voiding AS (
    SELECT 'order_feed' AS feed, source_file, count(*) AS voids
    FROM (FROM (${clean_orders}) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ${order_preference}) = 1)
    WHERE (quantity > 0 AND unit_price > 0) IS NOT TRUE
    GROUP BY ALL
)
SELECT delivered.*, count(in_silver.feed) AS current_rows, coalesce(voids, 0) AS voiding_rows,
       CASE WHEN delivered.feed = 'order_feed' THEN ${total: order_amount} END AS current_amount
FROM delivered LEFT JOIN in_silver USING (feed, source_file) LEFT JOIN voiding USING (feed, source_file)
GROUP BY delivered.feed, delivered.source_file, delivered_rows, voids
