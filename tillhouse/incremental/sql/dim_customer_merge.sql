WITH before AS (${earlier_feeds} FROM (${dim_customer})), after AS (${dim_customer})
SELECT a.*,
       CASE WHEN b.customer_key IS NULL THEN 'insert'
            WHEN (a.customer_name, a.email, a.city, a.state, a.signup_date)
                 IS DISTINCT FROM (b.customer_name, b.email, b.city, b.state, b.signup_date) THEN 'corrected'
            WHEN b.is_current AND NOT a.is_current THEN 'closed'
            WHEN a.effective_end <> b.effective_end THEN 'shortened'
            ELSE 'unchanged' END AS "action"
FROM after a LEFT JOIN before b ON a.customer_key = b.customer_key
