WITH reports AS (
    FROM (${clean_orders})
    WHERE order_id IS NOT NULL AND updated_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_date ORDER BY ${order_preference}) = 1
), states AS (
    SELECT *, lead(updated_date, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY updated_date) AS replaced_at
    FROM reports
    QUALIFY quantity > 0 AND unit_price > 0
), days AS (
    SELECT full_date AS snapshot_date, full_date + INTERVAL 1 DAY AS midnight,
           unnest(['Pending', 'Confirmed', 'Shipped']) AS order_status
    FROM (${dim_date})
)
SELECT snapshot_date, days.order_status, count(order_id) AS open_orders,
       ${total: quantity * unit_price::DECIMAL(23, 2)} AS open_amount
FROM days
LEFT JOIN states ON states.order_status = days.order_status AND updated_date < midnight AND midnight <= replaced_at
GROUP BY ALL
