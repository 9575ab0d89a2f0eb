SELECT date_trunc('hour', updated_date) AS window_start,
       date_trunc('hour', updated_date) + INTERVAL 1 HOUR AS window_end,
       order_status,
       count(DISTINCT (order_id, updated_date)) AS events
FROM (${clean_orders})
WHERE order_id IS NOT NULL AND updated_date IS NOT NULL
GROUP BY ALL
