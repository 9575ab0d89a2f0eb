nullif(fields[list_position(names, '$value')], '')
