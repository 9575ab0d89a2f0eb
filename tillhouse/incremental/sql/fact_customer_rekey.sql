SELECT o.order_id, o.customer_id, o.order_date, o.order_amount AS sales_amount,
       b.customer_key AS old_customer_key, a.customer_key AS new_customer_key,
       b.state AS old_state, a.state AS new_state, if(b.customer_key IS NULL, 'resolved', 'moved') AS reason
FROM (${silver_orders}) o
LEFT JOIN (${earlier_feeds} FROM (${dim_customer})) b
       ON b.customer_id = o.customer_id
      AND b.effective_start <= o.order_date AND o.order_date < coalesce(b.effective_end, 'infinity')
LEFT JOIN (${dim_customer}) a
       ON a.customer_id = o.customer_id
      AND a.effective_start <= o.order_date AND o.order_date < coalesce(a.effective_end, 'infinity')
WHERE a.customer_key IS DISTINCT FROM b.customer_key
