-- Each holdout row with its demand and profit at the baseline price.
-- uses: holdout_baselines, demand_steps
SELECT h.*, demand AS pred_qty_baseline, (coalesce(baseline_price, price) - unit_cost_assumed) * demand AS base_profit
FROM holdout_baselines h
ASOF JOIN demand_steps d
    ON h.stock_code = d.stock_code AND h.country_top = d.country_top AND h.sale_date = d.sale_date
    AND ln(greatest(coalesce(baseline_price, price), 1e-6)) <= edge
