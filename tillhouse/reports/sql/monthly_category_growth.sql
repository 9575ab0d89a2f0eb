WITH months AS (
    SELECT category, sales_month, count(*) AS orders, ${total: order_amount} AS sales_amount
    FROM (${categorized_sales})
    GROUP BY ALL
)
SELECT now.*,
       now.sales_amount / sum(now.sales_amount) OVER (PARTITION BY now.sales_month) AS month_share,
       now.sales_amount / m.sales_amount - 1 AS growth_on_month,
       now.sales_amount / y.sales_amount - 1 AS growth_on_year
FROM months now
LEFT JOIN months m ON m.category IS NOT DISTINCT FROM now.category AND m.sales_month = now.sales_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM now.category AND y.sales_month = now.sales_month - INTERVAL 1 YEAR
