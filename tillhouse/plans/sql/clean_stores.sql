SELECT store_id,
       trim(store_name, ' ') AS store_name,
       ${title_cased: city} AS city,
       ${title_cased: state} AS state,
       ${title_cased: region} AS region,
       source_file,
       ingest_timestamp
FROM store_feed
