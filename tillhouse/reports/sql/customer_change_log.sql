WITH attributes AS (
    FROM (${dim_customer}) UNPIVOT INCLUDE NULLS (text FOR attribute IN (customer_name, email, city, state))
)
SELECT later.customer_id, later.effective_start AS changed_at, later.attribute,
       earlier.text AS old_value, later.text AS new_value
FROM attributes earlier
JOIN attributes later
  ON later.customer_id = earlier.customer_id AND later.attribute = earlier.attribute
 AND later.effective_start = earlier.effective_end
WHERE earlier.text IS DISTINCT FROM later.text
