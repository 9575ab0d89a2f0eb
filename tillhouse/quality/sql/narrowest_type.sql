CASE WHEN count(text) = 0 THEN 'string'
     WHEN count(text) = count(${read_int: text}) THEN 'int'
     WHEN count(text) = count(${read_bigint: text}) THEN 'bigint'
     WHEN bool_and(regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *')) THEN 'double'
     WHEN count(text) = count(${read_time: text}) THEN 'timestamp'
     ELSE 'string' END
