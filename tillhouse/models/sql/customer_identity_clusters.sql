WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, email FROM (${clean_customers}) WHERE customer_id IS NOT NULL
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN addresses own ON own.customer_id = reached.other_id AND contains(own.email, '@')
    JOIN addresses theirs ON theirs.email = own.email
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
