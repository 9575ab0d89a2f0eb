SELECT * EXCLUDE (ingest_timestamp)
FROM (${clean_customers})
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_date DESC, customer_name, email, city, state, signup_date, source_file
) = 1
