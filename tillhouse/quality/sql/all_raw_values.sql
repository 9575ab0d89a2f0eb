${raw_values: order_feed}
UNION ALL ${raw_values: customer_feed}
UNION ALL ${raw_values: product_feed}
UNION ALL ${raw_values: store_feed}
