SELECT product_id,
       trim(product_name, ' ') AS product_name,
       ${title_cased: category} AS category,
       ${title_cased: sub_category} AS sub_category,
       try_cast(price::VARCHAR AS DECIMAL(12, 2)) AS price,
       supplier_id,
       ${read_time: updated_date} AS updated_date,
       source_file,
       ingest_timestamp
FROM product_feed
