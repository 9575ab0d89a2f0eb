WITH store_days AS (
    SELECT store_id, unnest((SELECT list(full_date) FROM (${dim_date}))) AS sales_date
    FROM (${dim_store})
    WHERE store_id IS NOT NULL
), sold AS (
    SELECT d.store_id, sales_date, count(quantity) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
           ${total: order_amount} AS sales_amount
    FROM store_days d LEFT JOIN (${silver_orders}) o ON o.store_id = d.store_id AND o.order_date::DATE = sales_date
    GROUP BY ALL
)
SELECT *,
       sum(sales_amount) OVER (PARTITION BY store_id ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING)
           AS trailing_7_day_amount,
       sum(sales_amount) OVER (PARTITION BY store_id, ${month_start: sales_date} ORDER BY sales_date)
           AS month_to_date_amount
FROM sold
