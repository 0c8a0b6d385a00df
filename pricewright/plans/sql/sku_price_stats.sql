-- uses: prepare_panel
SELECT stock_code, count(*) AS observations, min(price) AS hist_min_price, max(price) AS hist_max_price,
    median(price) AS median_price, 0.6 * median(price) AS unit_cost_assumed
FROM prepare_panel
GROUP BY stock_code
