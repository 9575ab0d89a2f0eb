SELECT order_id, customer_id, order_date, order_amount,
       row_number() OVER history AS order_number,
       date_diff('second', lag(order_date) OVER history, order_date) AS seconds_since_previous,
       sum(order_amount) OVER history AS cumulative_amount
FROM (${silver_orders})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
