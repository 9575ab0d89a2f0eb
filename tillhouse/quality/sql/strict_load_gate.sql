WITH checked AS (
    SELECT 'order_feed' AS feed, source_file,
           ${time_fault: order_date} || ${time_fault: updated_date}
               || if(quantity IS NOT NULL AND ${read_int: quantity} IS NULL, ['quantity'], [])
               || if(unit_price IS NOT NULL AND ${read_price: unit_price} IS NULL, ['unit_price'], []) AS faults
    FROM order_feed
    UNION ALL
    SELECT 'customer_feed', source_file, ${time_fault: signup_date} || ${time_fault: updated_date} FROM customer_feed
    UNION ALL
    SELECT 'product_feed', source_file,
           ${time_fault: updated_date} || if(NOT isfinite(price) OR abs(price) >= 9999999999.995, ['price'], [])
    FROM product_feed
)
SELECT feed, source_file, count(*) AS row_count, count(*) FILTER (len(faults) > 0) AS bad_rows,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(faults)))), ','), '') AS bad_columns,
       bad_rows = 0 AS passed
FROM checked
GROUP BY feed, source_file
