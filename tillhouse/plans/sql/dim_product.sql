SELECT sha256(product_id::VARCHAR) AS product_key, * EXCLUDE (source_file) FROM (${silver_products})
