WITH texts AS (
    SELECT file_path, entity, unnest(expected) AS column_name, unnest(fields) AS text FROM (${csv_lines}) WHERE fits
    UNION ALL
    SELECT file_path, entity, unnest(expected), NULL FROM (${csv_verdicts}) WHERE accepted
)
SELECT *
FROM (
    SELECT file_path, column_name, entity, count(text) AS filled_values, ${narrowest_type} AS file_type
    FROM texts GROUP BY ALL
)
JOIN (SELECT column_name, entity, ${narrowest_type} AS entity_type FROM texts GROUP BY ALL) USING (column_name, entity)
