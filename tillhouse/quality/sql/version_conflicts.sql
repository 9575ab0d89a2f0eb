WITH states AS (
    SELECT 'order_feed' AS feed, order_id AS business_id, updated_date,
           to_json((customer_id, product_id, store_id, order_date, quantity, unit_price, order_status)) AS variant
    FROM (${clean_orders})
    UNION ALL
    SELECT 'customer_feed', customer_id, updated_date, to_json((customer_name, email, city, state, signup_date))
    FROM (${clean_customers})
    UNION ALL
    SELECT 'product_feed', product_id, updated_date, to_json((product_name, category, sub_category, price, supplier_id))
    FROM (${clean_products})
    UNION ALL
    SELECT 'store_feed', store_id, NULL, to_json((store_name, city, state, region)) FROM (${clean_stores})
)
SELECT feed, business_id, updated_date, count(DISTINCT variant) AS variants, count(*) AS row_count,
       updated_date IS NOT DISTINCT FROM max(updated_date) OVER (PARTITION BY feed, business_id) AS is_latest
FROM states
WHERE business_id IS NOT NULL
GROUP BY feed, business_id, updated_date
QUALIFY variants > 1
