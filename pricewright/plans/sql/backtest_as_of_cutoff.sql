-- uses: split_panel, holdout_baselines, backtest_detail, demand_steps
WITH contexts AS (
    SELECT stock_code, country_top, sale_date, 0.8 * min(price) OVER product AS lo, 1.2 * max(price) OVER product AS hi,
        0.6 * median(price) OVER product AS cost
    FROM split_panel
    WHERE NOT is_holdout
    WINDOW product AS (PARTITION BY stock_code)
    QUALIFY sale_date = max(sale_date) OVER (PARTITION BY stock_code, country_top)
), tied AS (
    SELECT c.*, (candidate_price - cost) * demand AS profit
    FROM (SELECT *, lo + i * (hi - lo) / 24 AS candidate_price FROM contexts, range(25) grid(i)) c
    ASOF JOIN demand_steps d
        ON c.stock_code = d.stock_code AND c.country_top = d.country_top AND c.sale_date = d.sale_date
        AND ln(greatest(candidate_price, 1e-6)) <= edge
    QUALIFY profit >= max(profit) OVER (PARTITION BY c.stock_code, c.country_top) - 1e-9
), early AS (
    SELECT stock_code, country_top, min(candidate_price) AS early_price FROM tied GROUP BY stock_code, country_top
), valued AS (
    SELECT h.*, (coalesce(early_price, price) - unit_cost_assumed) * demand AS early_profit
    FROM (
        SELECT backtest_detail.*, unit_cost_assumed, early_price
        FROM backtest_detail
        JOIN holdout_baselines USING (stock_code, country_top, sale_date)
        LEFT JOIN early USING (stock_code, country_top)
    ) h
    ASOF JOIN demand_steps d
        ON h.stock_code = d.stock_code AND h.country_top = d.country_top AND h.sale_date = d.sale_date
        AND ln(greatest(coalesce(early_price, price), 1e-6)) <= edge
)
SELECT country_top, count(*) AS holdout_rows, count(*) FILTER (early_price IS NULL) AS fallback_rows,
    sum(base_profit) AS baseline_profit_total, sum(reco_profit) AS hindsight_profit_total,
    sum(early_profit) AS early_profit_total,
    CASE WHEN sum(base_profit) > 0 THEN sum(early_profit) / sum(base_profit) - 1 END AS early_uplift_ratio
FROM valued
GROUP BY country_top
