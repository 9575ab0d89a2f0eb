-- Rows, distinct keys and amount of the thirteen tables that a full load of the source files gives.
${loaded_feeds}
SELECT layer, table_name, row_count, distinct_keys, amount::DECIMAL(38, 2) AS amount
FROM (
    SELECT 'bronze' AS layer, 'customers' AS table_name, ${key_figures: customer_id}, NULL AS amount FROM customer_feed
    UNION ALL SELECT 'bronze', 'products', ${key_figures: product_id}, NULL FROM product_feed
    UNION ALL SELECT 'bronze', 'stores', ${key_figures: store_id}, NULL FROM store_feed
    UNION ALL SELECT 'bronze', 'orders', ${key_figures: order_id}, NULL FROM order_feed
    UNION ALL SELECT 'silver', 'customers', ${key_figures: customer_id}, NULL FROM (${silver_customers})
    UNION ALL SELECT 'silver', 'products', ${key_figures: product_id}, NULL FROM (${silver_products})
    UNION ALL SELECT 'silver', 'stores', ${key_figures: store_id}, NULL FROM (${silver_stores})
    UNION ALL SELECT 'silver', 'orders', ${key_figures: order_id}, ${total: order_amount} FROM (${silver_orders})
    UNION ALL SELECT 'gold', 'dim_customer', ${key_figures: customer_key}, NULL FROM (${dim_customer})
    UNION ALL SELECT 'gold', 'dim_product', ${key_figures: product_key}, NULL FROM (${dim_product})
    UNION ALL SELECT 'gold', 'dim_store', ${key_figures: store_key}, NULL FROM (${dim_store})
    UNION ALL SELECT 'gold', 'dim_date', ${key_figures: date_key}, NULL FROM (${dim_date})
    UNION ALL SELECT 'gold', 'fact_sales', ${key_figures: sales_key}, ${total: sales_amount} FROM (${fact_sales})
)
