-- The lines after the header of each accepted file.
SELECT *, len(fields) = len(expected) AS fits
FROM (
    SELECT *, list_transform(${csv_fields: raw_line}, lambda text: nullif(text, '')) AS fields
    FROM (SELECT file_path, entity, expected, unnest(lines[2:]) AS raw_line FROM (${csv_verdicts}) WHERE accepted)
)
