SELECT order_id, source_file, placed AS order_date, units AS quantity, price AS unit_price, updated AS updated_date,
       (units * price::DECIMAL(23, 2))::DECIMAL(23, 2) AS order_amount,
       (list_count([f.order_date, f.quantity, f.unit_price, f.updated_date])
           - list_count([placed, updated]) - list_count([units, price]))::INTEGER AS unreadable_values
FROM (
    SELECT *, ${read_time: order_date} AS placed, ${read_int: quantity} AS units,
           ${read_price: unit_price} AS price, ${read_time: updated_date} AS updated
    FROM order_feed
) f
