WITH arrivals AS MATERIALIZED (
    SELECT 'order_feed' AS feed, order_id AS id, updated_date, ingest_timestamp FROM (${clean_orders})
    UNION ALL SELECT 'customer_feed', customer_id, updated_date, ingest_timestamp FROM (${clean_customers})
    UNION ALL SELECT 'product_feed', product_id, updated_date, ingest_timestamp FROM (${clean_products})
), judged AS (
    SELECT *, date_diff('second', updated_date, date_trunc('second', ingest_timestamp)) AS delay,
           id IS NOT NULL AND max(updated_date) OVER earlier_loads > updated_date AS overtaken
    FROM arrivals
    WINDOW earlier_loads AS (
        PARTITION BY feed, id ORDER BY epoch_us(ingest_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT feed, ingest_timestamp::DATE AS ingest_date, count(*) AS row_count,
       count(*) - count(updated_date) AS undated_rows, count(*) FILTER (delay > 172800) AS late_rows,
       max(delay) AS max_delay_seconds, count(*) FILTER (overtaken) AS out_of_order_rows
FROM judged
GROUP BY ALL
