SELECT sha256(concat_ws('||', customer_id, updated_date)) AS customer_key,
       customer_id, customer_name, email, city, state, signup_date,
       updated_date AS effective_start,
       lead(updated_date) OVER (PARTITION BY customer_id ORDER BY updated_date NULLS FIRST) AS effective_end,
       effective_end IS NULL AS is_current
FROM (
    FROM (${clean_customers})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_date ORDER BY customer_name, email, city, state, signup_date
    ) = 1
)
