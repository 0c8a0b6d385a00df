-- uses: kept_lines
SELECT stock_code, sum(copies)::BIGINT AS line_count, sum(copies * quantity)::BIGINT AS qty, count(*) AS distinct_lines,
    sum(quantity)::BIGINT AS distinct_qty
FROM (
    SELECT stock_code, quantity, count(*) AS copies
    FROM kept_lines
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
)
GROUP BY stock_code
