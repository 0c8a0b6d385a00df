-- uses: latest_contexts, demand_steps
WITH candidates AS (
    SELECT *, (1 - margin_pct / 100) * hist_min_price AS lo, (1 + margin_pct / 100) * hist_max_price AS hi,
        lo + i * (hi - lo) / (grid_steps - 1) AS candidate_price
    FROM latest_contexts, (VALUES (5), (25), (49)) a(grid_steps), (VALUES (0), (10), (20)) b(margin_pct), range(49) c(i)
    WHERE i < grid_steps
), tied AS (
    SELECT c.*, demand, (candidate_price - 0.6 * median_price) * demand AS profit
    FROM candidates c
    ASOF JOIN demand_steps d
        ON c.stock_code = d.stock_code AND c.country_top = d.country_top AND c.sale_date = d.sale_date
        AND ln(greatest(candidate_price, 1e-6)) <= edge
    QUALIFY profit >= max(profit) OVER (PARTITION BY c.stock_code, c.country_top, grid_steps, margin_pct) - 1e-9
)
SELECT grid_steps, margin_pct, country_top, count(*) AS series_count, sum(demand) AS total_qty,
    sum(profit) AS total_profit, avg(candidate_price / median_price) AS mean_price_ratio
FROM (FROM tied QUALIFY i = min(i) OVER (PARTITION BY stock_code, country_top, grid_steps, margin_pct))
GROUP BY grid_steps, margin_pct, country_top
