-- uses: profit_curves, usable_costs, prepare_panel
FROM (
    SELECT stock_code, country_top, coalesce(actual, unit_cost_assumed) AS unit_cost,
        CASE WHEN actual IS NULL THEN 'proxy' ELSE 'actual' END AS cost_source, candidate_price AS recommended_price,
        pred_qty AS predicted_qty,
        (candidate_price - coalesce(actual, unit_cost_assumed)) * pred_qty AS predicted_profit
    FROM profit_curves LEFT JOIN (
        SELECT stock_code, arg_max(unit_cost, valid_from) AS actual
        FROM usable_costs
        WHERE valid_from <= (SELECT max(sale_date) FROM prepare_panel)
        GROUP BY stock_code
    ) USING (stock_code)
    QUALIFY predicted_profit >= max(predicted_profit) OVER (PARTITION BY stock_code, country_top) - 1e-9
)
QUALIFY recommended_price = min(recommended_price) OVER (PARTITION BY stock_code, country_top)
