WITH sales AS (${valid_latest_orders: order_id, product_id})
${linked_sales}
