WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS delivered, coalesce(quantity > 0 AND unit_price > 0, false) AS ok
    FROM (${clean_orders})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ${order_preference}) = 1
), layers AS (
    SELECT ${month_start: order_date} AS order_month, delivered, ok,
           if(ok, quantity * unit_price::DECIMAL(23, 2), NULL) AS order_amount
    FROM winners
    UNION ALL BY NAME
    SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS order_month, sales_amount,
           if(customer_key || product_key || store_key || date_key IS NULL, NULL, sales_amount) AS linked_amount
    FROM (${fact_sales})
)
SELECT order_month, sum(delivered)::BIGINT AS bronze_rows, sum(delivered - 1)::BIGINT AS superseded_rows,
       count(*) FILTER (NOT ok) AS invalid_orders, count(*) FILTER (ok) AS silver_rows,
       ${total: order_amount} AS silver_amount, count(sales_amount) AS fact_rows,
       ${total: sales_amount} AS fact_amount, ${total: linked_amount} AS resolved_amount
FROM layers
GROUP BY order_month
