-- The bronze products without their load time.
SELECT ${read_bigint: (item -> 'ProductID')::VARCHAR} AS product_id,
       item ->> 'ProductName' AS product_name,
       item ->> 'Category' AS category,
       item ->> 'SubCategory' AS sub_category,
       CASE WHEN json_type(item, 'Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> 'Price')::DOUBLE END AS price,
       ${read_bigint: (item -> 'SupplierID')::VARCHAR} AS supplier_id,
       item ->> 'UpdatedDate' AS updated_date,
       file_path AS source_file
FROM (SELECT file_path, unnest(objects) AS item FROM (${json_files}) WHERE accepted)
