-- Every file that the load accepts can also be read by name, so the fact afterwards is that of all such files.
WITH named AS MATERIALIZED (
    SELECT file_path, entity, names, ${csv_fields: raw_line} AS fields
    FROM (
        SELECT file_path, entity, names, unnest(lines[2:]) AS raw_line
        FROM (${csv_files})
        WHERE list_contains(names, lower(expected[1])) AND len(list_distinct(names)) = len(names)
    )
    WHERE len(fields) = len(names)
), earlier AS (SELECT *, true AS present FROM (${full_refresh})), later AS (
    WITH order_feed AS (
        SELECT ${read_bigint: orderid} AS order_id, ${read_bigint: customerid} AS customer_id,
               ${read_bigint: productid} AS product_id, ${read_bigint: storeid} AS store_id,
               ${named_field: orderdate} AS order_date, ${named_field: quantity} AS quantity,
               ${named_field: unitprice} AS unit_price, ${named_field: orderstatus} AS order_status,
               ${named_field: updateddate} AS updated_date, file_path AS source_file, NULL AS ingest_timestamp
        FROM (
            SELECT *, ${named_field: orderid} AS orderid, ${named_field: customerid} AS customerid,
                   ${named_field: productid} AS productid, ${named_field: storeid} AS storeid
            FROM named WHERE entity = 'orders'
        )
    ), customer_feed AS (
        SELECT ${read_bigint: id} AS customer_id, ${named_field: customername} AS customer_name,
               ${named_field: email} AS email, ${named_field: city} AS city, ${named_field: state} AS state,
               ${named_field: signupdate} AS signup_date, ${named_field: updateddate} AS updated_date,
               file_path AS source_file, NULL AS ingest_timestamp
        FROM (SELECT *, ${named_field: customerid} AS id FROM named WHERE entity = 'customers')
    ), store_feed AS (
        SELECT ${read_bigint: id} AS store_id, ${named_field: storename} AS store_name, ${named_field: city} AS city,
               ${named_field: state} AS state, ${named_field: region} AS region,
               file_path AS source_file, NULL AS ingest_timestamp
        FROM (SELECT *, ${named_field: storeid} AS id FROM named WHERE entity = 'stores')
    ), product_feed AS (SELECT *, NULL AS ingest_timestamp FROM (${loaded_products}))
    FROM (${fact_sales})
)
SELECT later.*, CASE WHEN present IS NULL THEN 'insert'
                     WHEN struct_insert(later, present := true) IS NOT DISTINCT FROM earlier THEN 'unchanged'
                     ELSE 'update' END AS action
FROM later LEFT JOIN earlier ON later.order_id IS NOT DISTINCT FROM earlier.order_id
UNION ALL
SELECT * EXCLUDE (present), 'delete' FROM earlier ANTI JOIN later ON later.order_id IS NOT DISTINCT FROM earlier.order_id
