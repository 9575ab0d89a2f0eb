CASE WHEN regexp_full_match($value, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
      AND NOT starts_with(trim($value, ' '), '0000')
     THEN try_cast(trim($value, ' ') AS TIMESTAMP) END
