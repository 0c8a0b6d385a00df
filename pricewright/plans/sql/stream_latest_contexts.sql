-- uses: stream_daily_sales
SELECT stock_code, country, sale_date, qty, price, avg(qty) OVER recent AS rolling_qty_7,
    avg(price) OVER recent AS rolling_price_7, avg(change) OVER recent AS rolling_price_change_7
FROM (
    SELECT *, coalesce(price / lag(price) OVER (PARTITION BY stock_code, country ORDER BY sale_date) - 1, 0) AS change
    FROM stream_daily_sales
)
WINDOW recent AS (PARTITION BY stock_code, country ORDER BY sale_date ROWS 6 PRECEDING)
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY stock_code, country)
