WITH before AS (${earlier_feeds} SELECT * EXCLUDE (source_file) FROM (${silver_orders})),
     after AS (SELECT * EXCLUDE (source_file) FROM (${silver_orders}))
SELECT after.*,
       CASE WHEN before.quantity IS NULL THEN 'insert'
            WHEN before IS DISTINCT FROM after THEN 'update'
            ELSE 'unchanged' END AS "action"
FROM after LEFT JOIN before ON before.order_id IS NOT DISTINCT FROM after.order_id
UNION ALL
SELECT *, 'delete' FROM before ANTI JOIN after ON before.order_id IS NOT DISTINCT FROM after.order_id
