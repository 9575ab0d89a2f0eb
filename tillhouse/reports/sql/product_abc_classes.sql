WITH products AS (
    SELECT product_id, category, supplier_id, ${total: order_amount} AS sales_amount
    FROM (${dim_product}) LEFT JOIN (${silver_orders}) USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first AS so_far,
           sum(sales_amount) OVER () AS all_sales
    FROM products
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_id)
)
SELECT * EXCLUDE (so_far, all_sales),
       so_far / nullif(all_sales, 0) AS cumulative_share,
       CASE WHEN sales_amount = 0 THEN 'unsold'
            WHEN (so_far - sales_amount) * 100 < all_sales * 80 THEN 'A'
            WHEN (so_far - sales_amount) * 100 < all_sales * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
