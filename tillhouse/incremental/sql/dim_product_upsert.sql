WITH before AS (${earlier_feeds} FROM (${dim_product})), after AS (${dim_product})
SELECT after.*,
       CASE WHEN before.price IS NULL THEN 'insert'
            WHEN before IS DISTINCT FROM after THEN 'update'
            ELSE 'unchanged' END AS "action",
       before.price AS previous_price
FROM after LEFT JOIN before ON before.product_id IS NOT DISTINCT FROM after.product_id
