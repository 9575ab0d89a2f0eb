${loaded_feeds}
FROM (${fact_sales})
