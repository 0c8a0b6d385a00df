-- uses: baseline_profits, recommend_prices, demand_steps
SELECT h.sale_date, h.stock_code, h.country_top, price, baseline_price, recommended_price, pred_qty_baseline,
    demand AS pred_qty_reco, base_profit, (recommended_price - unit_cost_assumed) * demand AS reco_profit
FROM (
    SELECT baseline_profits.*, recommended_price
    FROM baseline_profits JOIN recommend_prices USING (stock_code, country_top)
) h
ASOF JOIN demand_steps d
    ON h.stock_code = d.stock_code AND h.country_top = d.country_top AND h.sale_date = d.sale_date
    AND ln(greatest(recommended_price, 1e-6)) <= edge
