-- uses: prepare_panel, sku_price_stats
SELECT *,
    min(price) FILTER (side IS NULL) OVER (PARTITION BY stock_code) AS trimmed_min_price,
    max(price) FILTER (side IS NULL) OVER (PARTITION BY stock_code) AS trimmed_max_price
FROM (
    SELECT stock_code, country_top, sale_date, qty, price, median_price, price / median_price AS price_ratio,
        CASE WHEN price_ratio > 3 + 1e-9 THEN 'high' WHEN price_ratio < 1 / 3 - 1e-9 THEN 'low' END AS side
    FROM prepare_panel JOIN sku_price_stats USING (stock_code)
)
QUALIFY side IS NOT NULL
