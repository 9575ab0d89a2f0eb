-- Each CSV file with its lines that are not blank, its header and the header it should have.
SELECT file_path, entity,
       string_split(CASE entity
           WHEN 'orders' THEN 'OrderID,CustomerID,ProductID,StoreID,OrderDate,Quantity,UnitPrice,OrderStatus,UpdatedDate'
           WHEN 'customers' THEN 'CustomerID,CustomerName,Email,City,State,SignupDate,UpdatedDate'
           ELSE 'StoreID,StoreName,City,State,Region' END, ',') AS expected,
       lines,
       coalesce(list_transform(${csv_fields: lines[1]}, lambda name: lower(trim(name, ' '))), []) AS names
FROM (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(decode(file_bytes), '^\x{FEFF}', ''), '\r?\n|\r$'),
        lambda line: trim(line, ' ') <> ''
    ) AS lines
    FROM (${files_by_entity})
    WHERE entity <> 'products'
)
