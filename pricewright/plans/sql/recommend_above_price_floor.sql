-- uses: profit_curves, recommend_prices, latest_contexts, demand_steps
WITH floored AS (
    SELECT stock_code, country_top, sale_date, recommended_price AS free_price, unit_cost_assumed AS cost,
        CASE WHEN NOT isnan(min_advertised_price) THEN min_advertised_price ELSE 0 END AS lowest
    FROM recommend_prices JOIN latest_contexts USING (stock_code, country_top) LEFT JOIN sku_limits USING (stock_code)
), allowed AS (
    FROM (
        SELECT profit_curves.* FROM profit_curves JOIN floored USING (stock_code, country_top)
        WHERE candidate_price >= lowest - 1e-9
        QUALIFY pred_profit >= max(pred_profit) OVER (PARTITION BY stock_code, country_top) - 1e-9
    )
    QUALIFY grid_idx = min(grid_idx) OVER (PARTITION BY stock_code, country_top)
)
SELECT f.stock_code, f.country_top, free_price, coalesce(candidate_price, lowest) AS recommended_price,
    coalesce(pred_qty, demand) AS predicted_qty, coalesce(pred_profit, (lowest - cost) * demand) AS predicted_profit,
    CASE WHEN free_price >= lowest - 1e-9 THEN 'free' WHEN pred_qty IS NULL THEN 'floor' ELSE 'raised' END AS status
FROM (FROM floored LEFT JOIN allowed USING (stock_code, country_top)) f
ASOF JOIN demand_steps d
    ON f.stock_code = d.stock_code AND f.country_top = d.country_top AND f.sale_date = d.sale_date
    AND ln(greatest(lowest, 1e-6)) <= edge
