${loaded_feeds}
SELECT 'bronze' AS layer, table_name, bronze_rows AS row_count, 1 AS finished_in_attempt FROM (${silver_refresh})
UNION ALL SELECT 'silver', table_name, silver_rows, 2 FROM (${silver_refresh})
UNION ALL SELECT 'gold', table_name, row_count, 2 FROM (${star_totals})
