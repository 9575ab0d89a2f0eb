SELECT sha256(concat_ws('||', product_id, updated_date)) AS version_key,
       product_id, product_name, category, sub_category, price, supplier_id,
       updated_date AS effective_start,
       lead(updated_date) OVER (PARTITION BY product_id ORDER BY updated_date) AS effective_end,
       effective_end IS NULL AS is_current
FROM (
    FROM (${clean_products})
    WHERE product_id IS NOT NULL AND updated_date IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, updated_date ORDER BY product_name, category, sub_category, price, supplier_id
    ) = 1
)
