-- For each panel row, the leaves that it reaches at some price, with the interval of log prices at which it does.
-- uses: split_panel, tree_leaves
WITH open_leaves AS MATERIALIZED (
    SELECT country_top, dow, month, leaf_value, above[1] AS log_above, up_to[1] AS log_up_to,
        above[2] AS qty_above, up_to[2] AS qty_up_to, above[3] AS price_above, up_to[3] AS price_up_to,
        above[4] AS change_above, up_to[4] AS change_up_to
    FROM (
        FROM (SELECT DISTINCT country_top FROM split_panel), tree_leaves
        WHERE len([s FOR s IN market_steps
            IF ((s.feature = 'country_top=' || country_top)::INT <= s.threshold) <> s.went_left]) = 0
    ) JOIN (SELECT DISTINCT country_top, dow, month, is_weekend FROM split_panel) USING (country_top)
    WHERE dow > above[5] AND dow <= up_to[5] AND month > above[6] AND month <= up_to[6]
        AND is_weekend > above[7] AND is_weekend <= up_to[7]
)
SELECT stock_code, country_top, sale_date, is_priced, log_above, log_up_to, leaf_value
FROM (
    SELECT *, is_holdout OR sale_date = max(sale_date) OVER series_side AS is_priced
    FROM split_panel
    WINDOW series_side AS (PARTITION BY stock_code, country_top, is_holdout)
) JOIN open_leaves USING (country_top, dow, month)
WHERE rolling_qty_7 > qty_above AND rolling_qty_7 <= qty_up_to
    AND rolling_price_7 > price_above AND rolling_price_7 <= price_up_to
    AND rolling_price_change_7 > change_above AND rolling_price_change_7 <= change_up_to
