-- uses: profit_curves, sku_price_stats
FROM (
    SELECT stock_code, country_top, cost_pct, cost_pct / 100 * median_price AS unit_cost_assumed,
        candidate_price AS recommended_price, pred_qty AS predicted_qty,
        (candidate_price - cost_pct / 100 * median_price) * pred_qty AS predicted_profit
    FROM profit_curves JOIN sku_price_stats USING (stock_code), (VALUES (40), (50), (60), (70), (80)) costs(cost_pct)
    QUALIFY predicted_profit >= max(predicted_profit) OVER (PARTITION BY stock_code, country_top, cost_pct) - 1e-9
)
QUALIFY row_number() OVER (PARTITION BY stock_code, country_top, cost_pct ORDER BY recommended_price) = 1
