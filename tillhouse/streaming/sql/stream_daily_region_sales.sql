SELECT order_date::DATE AS sales_date, region, count(*) AS orders, ${total: order_amount} AS sales_amount,
       ${total: if(order_status = 'Cancelled', order_amount, 0)} AS cancelled_amount
FROM (${silver_orders}) LEFT JOIN (${dim_store}) USING (store_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
