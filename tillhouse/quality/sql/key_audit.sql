-- Audits one key of a table named facts against a table named members.
SELECT (SELECT count(*) FROM members) AS dimension_rows,
       count(*) - count(f.$value) AS null_key_facts,
       count(m.$value) AS matched_facts,
       count(f.$value) - count(m.$value) AS dangling_facts,
       count(DISTINCT f.$value) - count(DISTINCT m.$value) AS dangling_keys,
       coalesce(sum(sales_amount) FILTER (f.$value IS NOT NULL AND m.$value IS NULL), 0) AS dangling_amount,
       (SELECT count(*) FROM members) - count(DISTINCT m.$value) AS unused_members,
       count(f.$value) = count(m.$value) AS passed
FROM facts f LEFT JOIN members m ON f.$value = m.$value
