-- uses: holdout_baselines, score_saved_model
SELECT stock_code, count(*) AS holdout_rows, sum(qty)::BIGINT AS realised_qty, sum(pred_qty) AS predicted_qty,
    sum((price - unit_cost_assumed) * qty) AS realised_profit,
    sum((price - unit_cost_assumed) * pred_qty) AS predicted_profit,
    CASE WHEN realised_profit > 1e-6 THEN predicted_profit / realised_profit END AS profit_ratio
FROM holdout_baselines JOIN score_saved_model USING (stock_code, country_top, sale_date, qty)
GROUP BY stock_code
