SELECT grouping("year", region, category, order_status)::INTEGER AS rolled_up, "year", region, category, order_status,
       count(*) AS orders, sum(quantity)::BIGINT AS units, ${total: sales_amount} AS sales_amount,
       count(DISTINCT customer_id) AS customers
FROM (${sales_wide_export})
GROUP BY CUBE ("year", region, category, order_status)
HAVING count(*) > 0
