-- Each series' last row and its product's price range, after outliers have been replaced by the others' median.
-- uses: prepare_panel, price_outlier_days
WITH mended AS (
    SELECT stock_code, country_top, sale_date, dow, month, is_weekend, rolling_qty_7,
        if(side IS NULL, p.price, median(p.price) FILTER (side IS NULL) OVER (PARTITION BY stock_code)) AS price
    FROM prepare_panel p LEFT JOIN price_outlier_days USING (stock_code, country_top, sale_date)
), changed AS (
    SELECT *,
        coalesce(price / lag(price) OVER (PARTITION BY stock_code, country_top ORDER BY sale_date) - 1, 0) AS change
    FROM mended
)
SELECT stock_code, country_top, price,
    [rolling_qty_7, avg(price) OVER recent, avg(change) OVER recent, dow, month, is_weekend] AS other_features,
    min(price) OVER product AS hist_min_price, max(price) OVER product AS hist_max_price,
    median(price) OVER product AS median_price
FROM changed
WINDOW recent AS (PARTITION BY stock_code, country_top ORDER BY sale_date ROWS 6 PRECEDING),
    product AS (PARTITION BY stock_code)
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY stock_code, country_top)
