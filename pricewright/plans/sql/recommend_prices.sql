-- uses: grid_winners, latest_contexts
SELECT stock_code, country_top, candidate_price AS recommended_price, pred_qty AS predicted_qty,
    pred_profit AS predicted_profit, unit_cost_assumed, hist_min_price, hist_max_price, median_price
FROM grid_winners JOIN latest_contexts USING (stock_code, country_top)
