WITH reports AS (
    FROM (${clean_orders})
    WHERE order_id IS NOT NULL AND updated_date IS NOT NULL AND order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_date ORDER BY ${order_preference}) = 1
), stays AS (
    FROM reports QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_date)
), steps AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER timeline AS to_status,
           date_diff('second', updated_date, lead(updated_date) OVER timeline) AS duration
    FROM stays
    WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_date)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
