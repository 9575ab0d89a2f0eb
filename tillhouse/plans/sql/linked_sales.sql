-- The rows of a table named sales, with their dimension keys.
SELECT sha256(concat_ws('||', s.order_id, s.product_id)) AS sales_key,
       s.order_id, s.product_id, c.customer_key, p.product_key, t.store_key,
       strftime(s.order_date, '%Y%m%d')::INTEGER AS date_key,
       s.quantity, s.unit_price, s.order_amount AS sales_amount, s.order_status
FROM sales s
LEFT JOIN (${dim_customer}) c
       ON c.customer_id = s.customer_id
      AND c.effective_start <= s.order_date AND s.order_date < coalesce(c.effective_end, 'infinity')
LEFT JOIN (${dim_product}) p ON p.product_id = s.product_id
LEFT JOIN (${dim_store}) t ON t.store_id = s.store_id
