-- uses: prepare_panel
SELECT stock_code, country_top, sale_date, lag(price) OVER series AS previous_price, price,
    price / lag(price) OVER series - 1 AS price_change, (sale_date - lag(sale_date) OVER series)::INT AS gap_days,
    avg(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS qty_before,
    avg(qty) OVER (series ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS qty_after
FROM prepare_panel
WINDOW series AS (PARTITION BY stock_code, country_top ORDER BY sale_date)
QUALIFY abs(price_change) > 0.1 + 1e-9
