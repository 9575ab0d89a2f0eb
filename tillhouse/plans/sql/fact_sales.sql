WITH sales AS (${silver_orders})
SELECT * EXCLUDE (product_id) FROM (${linked_sales})
