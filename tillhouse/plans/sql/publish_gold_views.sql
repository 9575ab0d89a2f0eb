WITH layouts(view_name, layout) AS (VALUES
    ('fact_sales', 'sales_key string; order_id bigint; customer_key string; product_key string; store_key string; '
        || 'date_key int; quantity int; unit_price decimal(12,2); sales_amount decimal(23,2); order_status string'),
    ('dim_customer', 'customer_key string; customer_id bigint; customer_name string; email string; city string; '
        || 'state string; signup_date timestamp; effective_start timestamp; effective_end timestamp; '
        || 'is_current boolean'),
    ('dim_product', 'product_key string; product_id bigint; product_name string; category string; '
        || 'sub_category string; price decimal(12,2); supplier_id bigint; updated_date timestamp'),
    ('dim_store', 'store_key string; store_id bigint; store_name string; city string; state string; region string'),
    ('dim_date', 'date_key int; full_date date; year int; quarter int; month int; month_name string; week int; '
        || 'day int; day_name string')
), counts AS (
    SELECT 'fact_sales' AS view_name, list_value(*COLUMNS(*)) AS figures
    FROM (SELECT count(COLUMNS(*)), count(*) FROM (${fact_sales}))
    UNION ALL
    SELECT 'dim_customer', list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)), count(*) FROM (${dim_customer}))
    UNION ALL
    SELECT 'dim_product', list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)), count(*) FROM (${dim_product}))
    UNION ALL
    SELECT 'dim_store', list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)), count(*) FROM (${dim_store}))
    UNION ALL
    SELECT 'dim_date', list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)), count(*) FROM (${dim_date}))
), described AS (
    SELECT view_name, unnest(string_split(layout, '; ')) AS description,
           generate_subscripts(string_split(layout, '; '), 1)::INTEGER AS column_position
    FROM layouts
)
SELECT view_name, split_part(description, ' ', 1) AS column_name, column_position,
       split_part(description, ' ', 2) AS data_type, figures[-1] AS view_rows, figures[column_position] AS filled_rows
FROM described JOIN counts USING (view_name)
