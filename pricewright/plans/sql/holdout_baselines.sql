-- uses: split_panel
SELECT stock_code, country_top, sale_date, cutoff_date, qty, price, baseline_price, median_price_all,
    0.6 * median_price_all AS unit_cost_assumed
FROM split_panel JOIN (
    SELECT stock_code, median(price) FILTER (NOT is_holdout) AS baseline_price, median(price) AS median_price_all
    FROM split_panel
    GROUP BY stock_code
) USING (stock_code)
WHERE is_holdout
