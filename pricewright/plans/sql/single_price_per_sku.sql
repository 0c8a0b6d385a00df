-- uses: profit_curves
WITH totals AS (
    SELECT stock_code, count(*)::INT AS markets, candidate_price AS recommended_price, sum(pred_qty) AS predicted_qty,
        sum(pred_profit) AS predicted_profit, sum(own_best) AS separate_profit
    FROM (SELECT *, max(pred_profit) OVER (PARTITION BY stock_code, country_top) AS own_best FROM profit_curves)
    GROUP BY stock_code, candidate_price
)
FROM (FROM totals QUALIFY predicted_profit >= max(predicted_profit) OVER (PARTITION BY stock_code) - 1e-9)
QUALIFY recommended_price = min(recommended_price) OVER (PARTITION BY stock_code)
