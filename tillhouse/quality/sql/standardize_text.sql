SELECT *, count(*) OVER (PARTITION BY feed, column_name, clean_value) AS spellings
FROM (
    SELECT feed, column_name, raw_value,
           CASE WHEN ends_with(column_name, '_name') THEN trim(raw_value, ' ')
                WHEN column_name = 'email' THEN lower(trim(raw_value, ' '))
                ELSE ${title_cased: raw_value} END AS clean_value,
           count(*) AS row_count
    FROM (${all_raw_values})
    WHERE raw_value IS NOT NULL
      AND column_name IN ('customer_name', 'product_name', 'store_name', 'email', 'city', 'state', 'region',
                          'category', 'sub_category', 'order_status')
    GROUP BY feed, column_name, raw_value
)
