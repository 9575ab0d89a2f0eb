SELECT order_id, o.product_id, order_date, quantity, unit_price, price AS list_price, effective_start AS price_since,
       (quantity * (price - unit_price)::DECIMAL(23, 2))::DECIMAL(23, 2) AS discount_amount,
       CASE WHEN price IS NULL THEN 'no_list_price'
            WHEN unit_price = price THEN 'at_list'
            WHEN unit_price < price THEN 'below_list'
            ELSE 'above_list' END AS verdict
FROM (${silver_orders}) o
LEFT JOIN (${dim_product_history}) p
       ON p.product_id = o.product_id
      AND effective_start <= order_date AND order_date < coalesce(effective_end, 'infinity')
