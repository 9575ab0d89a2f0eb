SELECT 'dim_customer' AS dimension, * FROM (WITH history AS (${dim_customer}) ${history_faults: customer_id})
UNION ALL
SELECT 'dim_product_history', * FROM (WITH history AS (${dim_product_history}) ${history_faults: product_id})
