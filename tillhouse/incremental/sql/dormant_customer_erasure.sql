WITH activity AS MATERIALIZED (
    SELECT customer_id AS id, greatest(saved, ordered) AS last_active,
           coalesce(last_active < TIMESTAMP '2025-09-01', true) AS erased
    FROM (SELECT customer_id, greatest(max(signup_date), max(updated_date)) AS saved FROM (${clean_customers}) GROUP BY 1)
    LEFT JOIN (SELECT customer_id, max(order_date) AS ordered FROM (${silver_orders}) GROUP BY 1) USING (customer_id)
), erased_feed AS (
    SELECT customer_feed.* REPLACE (
        if(erased, NULL, customer_name) AS customer_name, if(erased, NULL, email) AS email, if(erased, NULL, city) AS city
    )
    FROM customer_feed JOIN activity ON customer_id IS NOT DISTINCT FROM id
)
SELECT * EXCLUDE (id)
FROM (WITH customer_feed AS (FROM erased_feed) FROM (${dim_customer})) JOIN activity ON customer_id IS NOT DISTINCT FROM id
