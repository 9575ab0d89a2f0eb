WITH sides AS (
    SELECT *, false AS is_new
    FROM (WITH order_feed AS (FROM order_feed WHERE ingest_timestamp < TIMESTAMP '2026-07-01') FROM (${fact_sales}))
    UNION ALL
    SELECT *, true FROM (${fact_sales})
), compared AS (
    SELECT * EXCLUDE (is_new), bool_or(NOT is_new) AS was_there, bool_or(is_new) AS is_there FROM sides GROUP BY ALL
)
SELECT date_key // 100 AS month_key, bool_or(was_there <> is_there) AS rewritten,
       count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
       ${total: if(was_there, sales_amount, 0)} AS amount_before,
       ${total: if(is_there, sales_amount, 0)} AS amount_after
FROM compared
GROUP BY ALL
