-- The purchase costs that can apply, one per product and first day.
SELECT stock_code, valid_from, arg_max(unit_cost, cost_id) AS unit_cost
FROM unit_costs
WHERE unit_cost > 0 AND NOT isnan(unit_cost) AND valid_from IS NOT NULL
GROUP BY stock_code, valid_from
