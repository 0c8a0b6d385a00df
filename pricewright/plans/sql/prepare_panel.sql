-- uses: daily_sales, sku_coverage
SELECT stock_code, country_top, sale_date, qty, price,
    (isodow(sale_date) - 1)::INT AS dow, month(sale_date)::INT AS month, (isodow(sale_date) >= 6)::INT AS is_weekend,
    avg(qty) OVER recent AS rolling_qty_7,
    avg(price) OVER recent AS rolling_price_7,
    avg(change) OVER recent AS rolling_price_change_7,
    ln(1 + qty) AS log_qty, ln(greatest(price, 1e-6)) AS log_price
FROM (
    SELECT *,
        coalesce(price / lag(price) OVER (PARTITION BY stock_code, country_top ORDER BY sale_date) - 1, 0) AS change
    FROM daily_sales
    WHERE stock_code IN (SELECT stock_code FROM sku_coverage WHERE kept)
)
WINDOW recent AS (PARTITION BY stock_code, country_top ORDER BY sale_date ROWS 6 PRECEDING)
