SELECT * FROM $value WHERE NOT list_has_any(string_split(file_path, '/'), ['', '.', '..'])
