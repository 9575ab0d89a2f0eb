WITH totals AS (
    SELECT region, year(order_date)::INTEGER AS "year", quarter(order_date)::INTEGER AS "quarter",
           product_id, product_name, sum(quantity)::BIGINT AS units, ${total: order_amount} AS sales_amount
    FROM (${silver_orders}) JOIN (${dim_product}) USING (product_id) JOIN (${dim_store}) USING (store_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, "year", "quarter",
       (row_number() OVER (PARTITION BY region, "year", "quarter" ORDER BY sales_amount DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units, sales_amount
FROM totals
QUALIFY sales_rank <= 10
