-- uses: kept_lines
SELECT stock_code, country, sale_date, count(*) AS line_count, sum(quantity)::BIGINT AS qty,
    sum(quantity * unit_price) / sum(quantity) AS price, max(loaded_at) AS last_loaded_at
FROM kept_lines
WHERE sale_date IS NOT NULL
GROUP BY stock_code, country, sale_date
