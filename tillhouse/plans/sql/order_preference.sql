-- The sort order that puts an order's winning state first. DuckDB sorts nulls last.
updated_date DESC, customer_id, product_id, store_id, order_date, quantity, unit_price, order_status, source_file
