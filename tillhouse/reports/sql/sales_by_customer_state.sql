WITH sales AS (
    SELECT "year", customer_state AS state_then, state AS state_now, sales_amount
    FROM (${sales_wide_export}) JOIN (${dim_customer}) USING (customer_id)
    WHERE is_current
), roles AS (
    SELECT "year", state_then AS state, sales_amount AS bought_there FROM sales
    UNION ALL BY NAME
    SELECT "year", state_now AS state, sales_amount AS lives_there FROM sales
)
SELECT "year", state, count(bought_there) AS orders_then, ${total: bought_there} AS amount_then,
       count(lives_there) AS orders_now, ${total: lives_there} AS amount_now
FROM roles
GROUP BY ALL
