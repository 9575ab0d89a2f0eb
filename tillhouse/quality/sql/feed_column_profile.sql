WITH feed_columns AS (
    SELECT 'order_feed' AS feed, * FROM (DESCRIBE order_feed)
    UNION ALL SELECT 'customer_feed', * FROM (DESCRIBE customer_feed)
    UNION ALL SELECT 'product_feed', * FROM (DESCRIBE product_feed)
    UNION ALL SELECT 'store_feed', * FROM (DESCRIBE store_feed)
)
SELECT feed, column_name,
       count(v.feed) AS row_count,
       count(v.feed) - count(raw_value) AS null_count,
       count(DISTINCT if(column_type = 'DOUBLE' AND raw_value = '-0.0', '0.0', raw_value)) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (regexp_full_match(raw_value, ' *')), NULL) AS blank_count,
       if(column_type = 'VARCHAR', count(*) FILTER (regexp_matches(raw_value, '^ +[^ ]|[^ ] +$')), NULL) AS padded_count,
       if(column_type = 'VARCHAR', max(length(raw_value)), NULL)::INTEGER AS max_length
FROM feed_columns LEFT JOIN (${all_raw_values}) v USING (feed, column_name)
WHERE column_name NOT IN ('source_file', 'ingest_timestamp')
GROUP BY feed, column_name, column_type
