-- The most profitable candidate of each series; of tied ones, the cheapest.
-- uses: profit_curves
FROM (FROM profit_curves QUALIFY pred_profit >= max(pred_profit) OVER (PARTITION BY stock_code, country_top) - 1e-9)
QUALIFY grid_idx = min(grid_idx) OVER (PARTITION BY stock_code, country_top)
