SELECT region, period, count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m-%d'), strftime(order_date, '%Y-%m'), strftime(order_date, '%Y')])
        AS period
    FROM (${silver_orders}) LEFT JOIN (${dim_store}) USING (store_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY ALL
