WITH facts AS (
    SELECT f.*, o.customer_id, o.product_id, o.store_id
    FROM (${fact_sales}) f JOIN (${silver_orders}) o ON f.order_id IS NOT DISTINCT FROM o.order_id
)
SELECT order_id, 'customer' AS dimension, customer_id AS business_id,
       CASE WHEN customer_id IS NULL THEN 'null_id'
            WHEN (customer_id IN (SELECT customer_id FROM customer_feed)) IS NOT TRUE THEN 'unknown_id'
            WHEN date_key IS NULL THEN 'no_order_date'
            WHEN customer_id IN (SELECT customer_id FROM (${clean_customers}) WHERE updated_date IS NOT NULL)
                THEN 'before_first_version'
            ELSE 'no_dated_version' END AS reason,
       sales_amount
FROM facts WHERE customer_key IS NULL
UNION ALL
SELECT order_id, 'product', product_id,
       CASE WHEN product_id IS NULL THEN 'null_id'
            WHEN product_id IN (SELECT product_id FROM product_feed) THEN 'no_valid_price'
            ELSE 'unknown_id' END,
       sales_amount
FROM facts WHERE product_key IS NULL
UNION ALL
SELECT order_id, 'store', store_id, if(store_id IS NULL, 'null_id', 'unknown_id'), sales_amount
FROM facts WHERE store_key IS NULL
UNION ALL
SELECT order_id, 'date', NULL, 'no_order_date', sales_amount FROM facts WHERE date_key IS NULL
