-- uses: kept_lines, usable_costs
SELECT k.stock_code, date_trunc('month', sale_date)::DATE AS sale_month,
    sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS revenue,
    coalesce(sum(quantity) FILTER (unit_cost IS NOT NULL), 0)::BIGINT AS costed_units,
    coalesce(sum(quantity * unit_price) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
    coalesce(sum(quantity * unit_cost), 0) AS total_cost,
    sum(quantity * unit_cost) / sum(quantity * unit_price) FILTER (unit_cost IS NOT NULL) AS cost_ratio
FROM kept_lines k ASOF LEFT JOIN usable_costs c ON k.stock_code = c.stock_code AND sale_date >= valid_from
WHERE sale_date IS NOT NULL
GROUP BY k.stock_code, sale_month
