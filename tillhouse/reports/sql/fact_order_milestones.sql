SELECT order_id, min(order_date) AS placed_at,
       min(updated_date) FILTER (order_status = 'Confirmed') AS confirmed_at,
       min(updated_date) FILTER (order_status = 'Shipped') AS shipped_at,
       min(updated_date) FILTER (order_status = 'Delivered') AS delivered_at,
       min(updated_date) FILTER (order_status = 'Cancelled') AS cancelled_at,
       date_diff('second', placed_at, shipped_at) AS seconds_to_ship,
       date_diff('second', placed_at, delivered_at) AS seconds_to_deliver,
       count(DISTINCT updated_date) AS versions
FROM (${clean_orders})
WHERE order_id IS NOT NULL
GROUP BY order_id
