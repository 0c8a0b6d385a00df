-- uses: prepare_panel, price_steps
SELECT stock_code, country_top, sale_date, qty, sum(leaf_value) AS prediction,
    greatest(exp(sum(leaf_value)) - 1, 0) AS pred_qty, log_qty - sum(leaf_value) AS residual
FROM prepare_panel JOIN price_steps USING (stock_code, country_top, sale_date)
WHERE log_price > log_above AND log_price <= log_up_to
GROUP BY stock_code, country_top, sale_date, qty, log_qty
