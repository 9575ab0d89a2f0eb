SELECT category, ${month_start: order_date} AS sales_month, order_amount
FROM (${silver_orders}) LEFT JOIN (${dim_product}) USING (product_id)
WHERE order_date IS NOT NULL
