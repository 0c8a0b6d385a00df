-- uses: recommend_prices
SELECT stock_code, country_top, recommended_price, predicted_profit, row_number() OVER overall AS overall_rank,
    row_number() OVER (PARTITION BY country_top ORDER BY round(predicted_profit, 6) DESC, stock_code) AS market_rank,
    sum(greatest(predicted_profit, 0)) OVER overall / nullif(sum(greatest(predicted_profit, 0)) OVER (), 0)
        AS cumulative_share
FROM recommend_prices
WINDOW overall AS (ORDER BY round(predicted_profit, 6) DESC, stock_code, country_top)
