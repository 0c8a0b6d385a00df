-- Every invoice line with the first cleaning rule that removes it.
SELECT * REPLACE (coalesce(stock_code, 'nan') AS stock_code, coalesce(country, 'Unknown') AS country),
    CASE
        WHEN starts_with(invoice_no, 'C') THEN 'cancelled'
        WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
        WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price < 0.01::DOUBLE THEN 'bad_price'
        ELSE 'kept'
    END AS line_outcome
FROM invoice_lines
