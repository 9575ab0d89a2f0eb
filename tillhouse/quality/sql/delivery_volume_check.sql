WITH loaded AS (
    SELECT 'order_feed' AS feed, source_file, ingest_timestamp::DATE AS ingest_date FROM order_feed
    UNION ALL SELECT 'customer_feed', source_file, ingest_timestamp::DATE FROM customer_feed
    UNION ALL SELECT 'product_feed', source_file, ingest_timestamp::DATE FROM product_feed
), calendar AS (
    SELECT feed, unnest(generate_series(min(ingest_date), max(last_day), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM (SELECT *, max(ingest_date) OVER () AS last_day FROM loaded)
    GROUP BY feed
), days AS (
    SELECT feed, ingest_date, count(DISTINCT source_file) AS files, count(source_file) AS row_count
    FROM calendar LEFT JOIN loaded USING (feed, ingest_date)
    GROUP BY ALL
)
SELECT days.*,
       list_median(list(earlier.row_count ORDER BY earlier.ingest_date DESC)[:4]) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'no_history'
            WHEN days.row_count = 0 THEN 'missing'
            WHEN days.row_count < usual_rows / 2 THEN 'low'
            WHEN days.row_count > usual_rows * 2 THEN 'high'
            ELSE 'usual' END AS verdict
FROM days
LEFT JOIN days earlier ON earlier.feed = days.feed AND earlier.row_count > 0
    AND earlier.ingest_date < days.ingest_date AND dayofweek(earlier.ingest_date) = dayofweek(days.ingest_date)
GROUP BY days.feed, days.ingest_date, days.files, days.row_count
