SELECT *,
       CASE WHEN regexp_full_match(file_path, 'orders/orders_[^/]*\.csv') THEN 'orders'
            WHEN regexp_full_match(file_path, 'customers/customers_[^/]*\.csv') THEN 'customers'
            WHEN regexp_full_match(file_path, 'products/products[^/]*\.json') THEN 'products'
            WHEN file_path = 'stores/stores.csv' THEN 'stores' END AS entity
FROM source_files
