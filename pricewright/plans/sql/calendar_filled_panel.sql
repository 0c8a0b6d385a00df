-- uses: prepare_panel
SELECT stock_code, country_top, sale_date, p.qty IS NOT NULL AS observed, coalesce(p.qty, 0) AS qty,
    last_value(p.price IGNORE NULLS) OVER series AS price,
    (sale_date - max(p.sale_date) OVER series)::INT AS days_since_sale,
    avg(coalesce(p.qty, 0)) OVER (series ROWS 6 PRECEDING) AS qty_7_days
FROM (
    SELECT stock_code, country_top,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM prepare_panel
    GROUP BY stock_code, country_top
) LEFT JOIN prepare_panel p USING (stock_code, country_top, sale_date)
WINDOW series AS (PARTITION BY stock_code, country_top ORDER BY sale_date)
