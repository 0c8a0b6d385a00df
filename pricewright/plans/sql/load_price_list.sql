SELECT *, count(proposed_price) OVER series AS prices_for_series, count(proposed_price) OVER series > 1 AS conflicting
FROM (
    SELECT nullif(stock_code, '') AS stock_code, nullif(country_top, '') AS country_top,
        CASE WHEN NOT isnan(proposed_price) THEN proposed_price END AS proposed_price, count(*) AS copies
    FROM price_proposals
    GROUP BY 1, 2, 3
)
WINDOW series AS (PARTITION BY stock_code, country_top)
