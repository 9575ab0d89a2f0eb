SELECT * EXCLUDE (ingest_timestamp)
FROM (${clean_products})
WHERE price > 0
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_date DESC, product_name, category, sub_category, price, supplier_id, source_file
) = 1
