-- uses: daily_sales
SELECT stock_code, count(*) AS observations, count(DISTINCT sale_date) AS sale_days,
    count(DISTINCT country_top)::INT AS markets, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) >= 60 AS kept
FROM daily_sales
GROUP BY stock_code
