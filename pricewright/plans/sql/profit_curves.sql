-- uses: latest_contexts, demand_steps
SELECT c.stock_code, c.country_top, grid_idx, candidate_price, 0.6 * median_price AS unit_cost_assumed,
    demand AS pred_qty, (candidate_price - 0.6 * median_price) * demand AS pred_profit
FROM (
    SELECT *, 0.8 * hist_min_price + grid_idx * (1.2 * hist_max_price - 0.8 * hist_min_price) / 24 AS candidate_price
    FROM latest_contexts, (SELECT range::INT AS grid_idx FROM range(25))
) c
ASOF JOIN demand_steps d
    ON c.stock_code = d.stock_code AND c.country_top = d.country_top AND c.sale_date = d.sale_date
    AND ln(greatest(candidate_price, 1e-6)) <= edge
