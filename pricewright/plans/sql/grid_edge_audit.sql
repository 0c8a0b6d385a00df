-- uses: grid_winners, latest_contexts
SELECT country_top, count(*) AS series_count,
    count(*) FILTER (grid_idx = 0) AS at_lowest, count(*) FILTER (grid_idx = 24) AS at_highest,
    count(*) FILTER (candidate_price < hist_min_price - 1e-9) AS below_history,
    count(*) FILTER (candidate_price > hist_max_price + 1e-9) AS above_history,
    count(*) FILTER (pred_profit <= 1e-9) AS no_profit, count(*) FILTER (age_days >= 56) AS stale
FROM grid_winners JOIN latest_contexts USING (stock_code, country_top)
GROUP BY country_top
