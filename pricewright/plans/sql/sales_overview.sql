-- uses: bucketed_lines
SELECT ['month_market', 'month', 'market', 'total'][1 + grouping(in_month, market)] AS grain,
    coalesce(in_month, 'ALL') AS sale_month, coalesce(market, 'ALL') AS country_top,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS revenue,
    sum(quantity * unit_price) / sum(quantity) AS mean_price, count(DISTINCT stock_code) AS skus,
    count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM (
    SELECT * EXCLUDE (country_top), strftime(sale_date, '%Y-%m') AS in_month, country_top AS market
    FROM bucketed_lines
    WHERE sale_date IS NOT NULL
)
GROUP BY CUBE (in_month, market)
HAVING count(*) > 0
