SELECT order_id, product_id, updated_date, source_file,
       CASE WHEN row_number() OVER best_first = 1 THEN
                CASE WHEN coalesce(quantity, 0) <= 0 THEN 'invalid_quantity'
                     WHEN coalesce(unit_price, 0) <= 0 THEN 'invalid_price' END
            WHEN updated_date IS DISTINCT FROM first_value(updated_date) OVER best_first THEN 'superseded'
            WHEN details IS NOT DISTINCT FROM first_value(details) OVER best_first THEN 'duplicate'
            ELSE 'lost_tie' END AS reason
FROM (
    SELECT *, (customer_id, product_id, store_id, order_date, quantity, unit_price, order_status) AS details
    FROM (${clean_orders})
)
WINDOW best_first AS (PARTITION BY order_id ORDER BY ${order_preference})
QUALIFY reason IS NOT NULL
