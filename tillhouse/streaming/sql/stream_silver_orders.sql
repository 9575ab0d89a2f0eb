${silver_orders}
