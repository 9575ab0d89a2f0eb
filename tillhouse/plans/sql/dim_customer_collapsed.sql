WITH marked AS (
    SELECT *,
           (customer_name, email, city, state, signup_date) IS DISTINCT FROM
               lag((customer_name, email, city, state, signup_date)) OVER history AS opens
    FROM (${dim_customer})
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_start NULLS FIRST)
), runs AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY effective_start NULLS FIRST) AS run FROM marked
), sized AS (
    SELECT * EXCLUDE (effective_end), count(*) OVER (PARTITION BY customer_id, run) AS merged_versions FROM runs
)
SELECT customer_key, customer_id, customer_name, email, city, state, signup_date, effective_start,
       lead(effective_start) OVER (PARTITION BY customer_id ORDER BY run) AS effective_end,
       effective_end IS NULL AS is_current,
       merged_versions
FROM sized
WHERE opens
