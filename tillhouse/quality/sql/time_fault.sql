if($value IS NOT NULL AND ${read_time} IS NULL, ['$value'], [])
