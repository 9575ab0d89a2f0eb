WITH before AS (${earlier_feeds} FROM (${fact_sales})), after AS (${fact_sales}), differences AS (
    SELECT *, false AS is_new FROM (FROM before EXCEPT FROM after)
    UNION ALL
    SELECT *, true FROM (FROM after EXCEPT FROM before)
)
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER (PARTITION BY order_id) = 1 THEN if(is_new, 'insert', 'delete')
            ELSE if(is_new, 'update_after', 'update_before') END AS change_type
FROM differences
