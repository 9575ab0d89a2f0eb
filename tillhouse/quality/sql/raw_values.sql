-- Every value of a feed's business columns, as text.
SELECT '$value' AS feed, column_name, raw_value
FROM (SELECT COLUMNS(* EXCLUDE (source_file, ingest_timestamp))::VARCHAR FROM $value)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
