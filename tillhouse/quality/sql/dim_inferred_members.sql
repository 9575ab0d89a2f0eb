WITH sales AS (${silver_orders}), waiting AS (
    SELECT 'customer' AS dimension, customer_id AS business_id, order_date, order_amount
    FROM sales ANTI JOIN (${dim_customer}) USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, order_date, order_amount FROM sales ANTI JOIN (${dim_product}) USING (product_id)
    UNION ALL
    SELECT 'store', store_id, order_date, order_amount FROM sales ANTI JOIN (${dim_store}) USING (store_id)
)
SELECT dimension, business_id, sha256(business_id::VARCHAR) AS member_key, min(order_date) AS first_order_date,
       count(*) AS orders, ${total: order_amount} AS sales_amount
FROM waiting
WHERE business_id IS NOT NULL
GROUP BY dimension, business_id
