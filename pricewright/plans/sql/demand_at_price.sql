-- uses: latest_contexts, recommend_prices, demand_steps
SELECT p.stock_code, p.country_top, proposed_price, p.sale_date IS NOT NULL AS known_series, demand AS pred_qty,
    (proposed_price - unit_cost_assumed) * demand AS pred_profit, recommended_price,
    predicted_profit - (proposed_price - unit_cost_assumed) * demand AS profit_gap
FROM (
    SELECT stock_code, country_top, proposed_price, sale_date, unit_cost_assumed, recommended_price, predicted_profit
    FROM (SELECT DISTINCT * FROM price_proposals)
    LEFT JOIN latest_contexts USING (stock_code, country_top)
    LEFT JOIN recommend_prices USING (stock_code, country_top)
    WHERE stock_code IS NOT NULL AND country_top IS NOT NULL AND NOT isnan(proposed_price)
) p
ASOF LEFT JOIN demand_steps d
    ON p.stock_code = d.stock_code AND p.country_top = d.country_top AND p.sale_date = d.sale_date
    AND ln(greatest(proposed_price, 1e-6)) <= edge
