-- uses: prepare_panel, sku_price_stats
SELECT stock_code, country_top, sale_date, (max(sale_date) OVER () - sale_date)::INT AS age_days, price, dow, month,
    is_weekend, rolling_qty_7, rolling_price_7, rolling_price_change_7, hist_min_price, hist_max_price, median_price
FROM prepare_panel JOIN sku_price_stats USING (stock_code)
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY stock_code, country_top)
