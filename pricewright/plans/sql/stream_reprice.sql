-- uses: recommend_prices
FROM recommend_prices
