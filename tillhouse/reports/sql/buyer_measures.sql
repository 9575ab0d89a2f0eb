SELECT customer_id, (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INTEGER AS recency_days,
       count(*) AS orders, ${total: order_amount} AS sales_amount
FROM (${silver_orders})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
