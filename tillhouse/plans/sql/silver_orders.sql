${valid_latest_orders: order_id}
