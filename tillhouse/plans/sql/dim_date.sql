SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
       full_date,
       year(full_date)::INTEGER AS "year",
       quarter(full_date)::INTEGER AS "quarter",
       month(full_date)::INTEGER AS "month",
       monthname(full_date) AS month_name,
       weekofyear(full_date)::INTEGER AS "week",
       day(full_date)::INTEGER AS "day",
       dayname(full_date) AS day_name
FROM (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS full_date
    FROM (${silver_orders})
)
