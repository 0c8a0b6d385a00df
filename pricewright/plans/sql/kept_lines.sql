-- The invoice lines that count as sales.
SELECT * REPLACE (coalesce(stock_code, 'nan') AS stock_code, coalesce(country, 'Unknown') AS country),
    invoice_date::DATE AS sale_date
FROM invoice_lines
WHERE quantity >= 1 AND unit_price >= 0.01::DOUBLE AND NOT isnan(unit_price)
    AND (invoice_no IS NULL OR NOT starts_with(invoice_no, 'C'))
