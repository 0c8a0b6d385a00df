-- uses: kept_lines
SELECT stock_code, country, sale_date, count(*) AS line_count, sum(quantity)::BIGINT AS qty,
    sum(quantity * unit_price) / sum(quantity) AS price,
    CASE WHEN bool_and(loaded_at <= split) THEN 'unchanged' WHEN bool_and(loaded_at > split) THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM kept_lines, (SELECT max(loaded_at) - INTERVAL 14 DAY AS split FROM invoice_lines)
WHERE sale_date IS NOT NULL
GROUP BY stock_code, country, sale_date
