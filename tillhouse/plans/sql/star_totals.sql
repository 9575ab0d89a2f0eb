SELECT 'fact_sales' AS table_name, count(*) AS row_count, ${total: sales_amount} AS sales_amount FROM (${fact_sales})
UNION ALL SELECT 'dim_customer', count(*), NULL FROM (${dim_customer})
UNION ALL SELECT 'dim_product', count(*), NULL FROM (${dim_product})
UNION ALL SELECT 'dim_store', count(*), NULL FROM (${dim_store})
UNION ALL SELECT 'dim_date', count(*), NULL FROM (${dim_date})
