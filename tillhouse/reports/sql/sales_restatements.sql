WITH states AS (${clean_orders}),
closes AS (SELECT DISTINCT ${month_start: ingest_timestamp} AS close_month FROM states),
known AS (
    SELECT close_month, ${month_start: order_date} AS order_month, quantity * unit_price::DECIMAL(23, 2) AS amount
    FROM closes JOIN states ON ingest_timestamp < close_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY close_month, order_id ORDER BY ${order_preference}) = 1
        AND quantity > 0 AND unit_price > 0 AND order_date IS NOT NULL
), finally AS (
    SELECT ${month_start: order_date} AS order_month, sum(order_amount) AS final_amount
    FROM (${silver_orders})
    GROUP BY ALL
)
SELECT close_month, order_month, count(*) AS orders, ${total: amount} AS sales_amount,
       coalesce(final_amount, 0) - sales_amount AS later_change
FROM known LEFT JOIN finally USING (order_month)
GROUP BY close_month, order_month, final_amount
