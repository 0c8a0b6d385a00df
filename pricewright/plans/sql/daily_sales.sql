-- uses: bucketed_lines
SELECT stock_code, country_top, sale_date, count(*) AS line_count, sum(quantity)::BIGINT AS qty,
    sum(quantity * unit_price) AS revenue, sum(quantity * unit_price) / sum(quantity) AS price
FROM bucketed_lines
WHERE sale_date IS NOT NULL
GROUP BY stock_code, country_top, sale_date
