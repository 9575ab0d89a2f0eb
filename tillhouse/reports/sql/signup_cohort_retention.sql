WITH members AS (
    SELECT customer_id, ${month_start: signup_date} AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (${silver_customers})
    WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS active_customers, ${total: order_amount} AS sales_amount,
       active_customers / cohort_size AS retention
FROM members JOIN (${silver_orders}) USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_size
