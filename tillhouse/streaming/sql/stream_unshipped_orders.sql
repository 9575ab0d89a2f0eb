WITH progress AS (
    SELECT order_id, min(order_date) AS placed_at, placed_at + INTERVAL 168 HOUR AS deadline,
           min(updated_date) FILTER (order_status IN ('Shipped', 'Delivered', 'Cancelled')) AS resolved_at,
           max(max(updated_date)) OVER () AS clock
    FROM (${clean_orders})
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT * EXCLUDE (clock), if(resolved_at IS NULL, 'still_open', 'resolved_late') AS alert
FROM progress
WHERE deadline < clock AND (resolved_at IS NULL OR resolved_at > deadline)
