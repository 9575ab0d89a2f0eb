WITH months AS (SELECT DISTINCT ${month_start: full_date} AS snapshot_month FROM (${dim_date})),
standings AS (
    SELECT snapshot_month, customer_id,
           last(state ORDER BY effective_start) AS closing_state,
           last(state ORDER BY effective_start) FILTER (effective_start < snapshot_month) AS opening_state,
           min(effective_start) >= snapshot_month AS is_new
    FROM months JOIN (${dim_customer}) ON effective_start < snapshot_month + INTERVAL 1 MONTH
    WHERE customer_id IS NOT NULL
    GROUP BY snapshot_month, customer_id
)
SELECT snapshot_month, closing_state AS state, count(*) AS customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new AND opening_state IS DISTINCT FROM closing_state) AS moved_in
FROM standings
GROUP BY snapshot_month, closing_state
