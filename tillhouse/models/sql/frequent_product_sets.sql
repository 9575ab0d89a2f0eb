WITH RECURSIVE contents AS MATERIALIZED (
    SELECT order_id, product_id, count(DISTINCT order_id) OVER () AS all_baskets,
           count(*) OVER (PARTITION BY product_id) / all_baskets AS product_support
    FROM (${valid_latest_orders: order_id, product_id})
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), subsets(order_id, all_baskets, products, if_independent) AS (
    SELECT order_id, all_baskets, [product_id], product_support FROM contents
    UNION ALL
    SELECT s.order_id, s.all_baskets, list_append(products, product_id), if_independent * product_support
    FROM subsets s JOIN contents c ON c.order_id = s.order_id AND c.product_id > products[-1]
    WHERE len(products) < 4
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / all_baskets AS support, support / any_value(if_independent) AS lift
FROM subsets
WHERE len(products) > 1
GROUP BY products, all_baskets
HAVING count(*) >= 3 AND count(*) * 100000 >= all_baskets
