WITH by_order AS (
    SELECT ${month_start: order_date} AS order_month, count(*) AS orders, sum(order_amount) AS amount
    FROM (${silver_orders})
    GROUP BY ALL
), by_line AS (
    SELECT ${month_start: order_date} AS order_month, count(*) AS lines, sum(order_amount) AS amount
    FROM (${valid_latest_orders: order_id, product_id})
    GROUP BY ALL
)
SELECT l.order_month, coalesce(orders, 0) AS orders, lines,
       coalesce(o.amount, 0) AS order_grain_amount, l.amount AS line_grain_amount,
       line_grain_amount - order_grain_amount AS shortfall
FROM by_line l LEFT JOIN by_order o ON o.order_month IS NOT DISTINCT FROM l.order_month
