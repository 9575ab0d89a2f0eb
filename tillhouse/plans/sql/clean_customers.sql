SELECT customer_id,
       trim(customer_name, ' ') AS customer_name,
       lower(trim(email, ' ')) AS email,
       ${title_cased: city} AS city,
       ${title_cased: state} AS state,
       ${read_time: signup_date} AS signup_date,
       ${read_time: updated_date} AS updated_date,
       source_file,
       ingest_timestamp
FROM customer_feed
