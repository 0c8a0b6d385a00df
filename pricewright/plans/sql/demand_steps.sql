-- Predicted demand as a step function of the log price, for holdout rows and each series' last training row.
-- uses: price_steps
WITH priced AS MATERIALIZED (
    FROM price_steps WHERE is_priced
), edges AS (
    SELECT DISTINCT stock_code, country_top, sale_date, log_up_to AS edge FROM priced
)
SELECT stock_code, country_top, sale_date, edge, greatest(exp(fsum(leaf_value)) - 1, 0) AS demand
FROM edges JOIN priced USING (stock_code, country_top, sale_date)
WHERE edge > log_above AND edge <= log_up_to
GROUP BY stock_code, country_top, sale_date, edge
