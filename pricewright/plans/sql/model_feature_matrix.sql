-- uses: split_panel
WITH scaled AS (
    SELECT stock_code, country_top, sale_date, is_holdout, log_qty, feature,
        (value - avg(value) FILTER (NOT is_holdout) OVER same)
            / CASE WHEN stddev_pop(value) FILTER (NOT is_holdout) OVER same < 1e-9 THEN 1
                ELSE stddev_pop(value) FILTER (NOT is_holdout) OVER same END AS z,
        dense_rank() OVER (ORDER BY country_top) - 1 AS market_no
    FROM split_panel
    UNPIVOT (value FOR feature IN (
        log_price, rolling_qty_7, rolling_price_7, rolling_price_change_7, dow, month, is_weekend
    ))
    WINDOW same AS (PARTITION BY feature)
)
SELECT stock_code, country_top, sale_date, is_holdout, log_qty,
    max(z) FILTER (feature = 'log_price') AS z_log_price,
    max(z) FILTER (feature = 'rolling_qty_7') AS z_rolling_qty_7,
    max(z) FILTER (feature = 'rolling_price_7') AS z_rolling_price_7,
    max(z) FILTER (feature = 'rolling_price_change_7') AS z_rolling_price_change_7,
    max(z) FILTER (feature = 'dow') AS z_dow,
    max(z) FILTER (feature = 'month') AS z_month,
    max(z) FILTER (feature = 'is_weekend') AS z_is_weekend,
    (market_no = 0)::INT AS country_0, (market_no = 1)::INT AS country_1, (market_no = 2)::INT AS country_2,
    (market_no = 3)::INT AS country_3, (market_no = 4)::INT AS country_4, (market_no = 5)::INT AS country_5
FROM scaled
GROUP BY stock_code, country_top, sale_date, is_holdout, log_qty, market_no
