-- uses: prepare_panel
WITH fitted AS (
    SELECT stock_code, regr_slope(log_qty, log_price) AS elasticity, regr_intercept(log_qty, log_price) AS intercept,
        CASE WHEN max(qty) > min(qty) THEN corr(log_qty, log_price) ^ 2 END AS r_squared, avg(log_price) AS centre
    FROM prepare_panel
    GROUP BY stock_code
    HAVING max(log_price) - min(log_price) >= 1e-9
)
SELECT stock_code, count(*) AS observations, elasticity, intercept, r_squared,
    sqrt(sum((log_qty - intercept - elasticity * log_price) ^ 2) / (count(*) - 2) / sum((log_price - centre) ^ 2))
        AS std_error
FROM prepare_panel LEFT JOIN fitted USING (stock_code)
GROUP BY stock_code, elasticity, intercept, r_squared
