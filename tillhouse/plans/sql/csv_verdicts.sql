SELECT *, names = list_transform(expected, lambda name: lower(name)) AS accepted FROM (${csv_files})
