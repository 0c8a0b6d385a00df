-- uses: kept_lines
SELECT coalesce(invoice_no, 'nan') AS invoice_no, stock_code, description, quantity, invoice_date, unit_price,
    customer_id, country, sale_date
FROM kept_lines
