-- Each sheet's headers, trimmed and then renamed, beside the required names.
SELECT sheet_id, book_id,
    [regexp_replace(h, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR h IN headers] AS trimmed,
    [CASE h WHEN 'Invoice' THEN 'InvoiceNo' WHEN 'Customer ID' THEN 'CustomerID' WHEN 'Price' THEN 'UnitPrice'
        ELSE h END FOR h IN trimmed] AS names,
    ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']
        AS required
FROM sheet_headers
