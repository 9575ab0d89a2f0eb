SELECT 'fact_sales' AS table_name, ${key_figures: sales_key},
       count(*) - count(customer_key || product_key || store_key || date_key) AS unresolved_rows,
       ${total: sales_amount} AS sales_amount
FROM (${fact_sales})
UNION ALL SELECT 'dim_customer', ${key_figures: customer_key}, NULL, NULL FROM (${dim_customer})
UNION ALL SELECT 'dim_product', ${key_figures: product_key}, NULL, NULL FROM (${dim_product})
UNION ALL SELECT 'dim_store', ${key_figures: store_key}, NULL, NULL FROM (${dim_store})
UNION ALL SELECT 'dim_date', ${key_figures: date_key}, NULL, NULL FROM (${dim_date})
