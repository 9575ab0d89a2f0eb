SELECT order_id, order_status, quantity, unit_price, sales_amount, full_date, "year", "month", day_name,
       customer_id, customer_name, c.city AS customer_city, c.state AS customer_state,
       product_id, product_name, category, sub_category, store_id, store_name, region
FROM (${fact_sales})
LEFT JOIN (${dim_date}) USING (date_key)
LEFT JOIN (${dim_customer}) c USING (customer_key)
LEFT JOIN (${dim_product}) USING (product_key)
LEFT JOIN (${dim_store}) USING (store_key)
