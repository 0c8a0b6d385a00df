-- uses: holdout_baselines, demand_steps
SELECT *, pred_qty / nullif(max(pred_qty) FILTER (price_pct = 100) OVER (PARTITION BY country_top), 0) AS qty_index
FROM (
    SELECT h.country_top, price_pct, count(*) AS holdout_rows, sum(demand) AS pred_qty,
        sum(moved * demand) AS pred_revenue, sum((moved - unit_cost_assumed) * demand) AS pred_profit
    FROM (
        SELECT *, price * price_pct / 100 AS moved
        FROM holdout_baselines, (SELECT range::INT AS price_pct FROM range(70, 131, 10))
    ) h
    ASOF JOIN demand_steps d
        ON h.stock_code = d.stock_code AND h.country_top = d.country_top AND h.sale_date = d.sale_date
        AND ln(greatest(moved, 1e-6)) <= edge
    GROUP BY h.country_top, price_pct
)
