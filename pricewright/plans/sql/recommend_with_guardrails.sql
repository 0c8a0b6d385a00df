-- uses: mended_contexts, tree_leaves
WITH bounded AS (
    SELECT stock_code, country_top, 0.6 * median_price AS cost, price AS current_price,
        CASE WHEN NOT isnan(min_advertised_price) THEN min_advertised_price END AS price_floor,
        greatest(hist_min_price, 0.85 * price, price_floor) AS lowest_allowed,
        greatest(least(hist_max_price, 1.15 * price), price_floor) AS highest_allowed
    FROM mended_contexts LEFT JOIN sku_limits USING (stock_code)
), open_leaves AS MATERIALIZED (
    SELECT stock_code, country_top, leaf_value, above[1] AS log_above, up_to[1] AS log_up_to
    FROM mended_contexts, tree_leaves
    WHERE list_bool_and([other_features[i] > above[i + 1] AND other_features[i] <= up_to[i + 1] FOR i IN range(1, 7)])
        AND len([s FOR s IN market_steps
            IF ((s.feature = 'country_top=' || country_top)::INT <= s.threshold) <> s.went_left]) = 0
), scored AS (
    SELECT c.*, greatest(exp(fsum(leaf_value)) - 1, 0) AS predicted_qty
    FROM (
        SELECT *, if(i < 0, current_price, lowest_allowed + i * (highest_allowed - lowest_allowed) / 24)
            AS recommended_price
        FROM bounded, range(-1, 25) grid(i)
    ) c JOIN open_leaves USING (stock_code, country_top)
    WHERE ln(recommended_price) > log_above AND ln(recommended_price) <= log_up_to
    GROUP BY ALL
), tied AS (
    SELECT *, (recommended_price - cost) * predicted_qty AS predicted_profit,
        arg_min(predicted_profit, i) OVER series AS current_profit,
        CASE WHEN recommended_price >= lowest_allowed THEN predicted_profit END AS allowed_profit
    FROM scored
    WINDOW series AS (PARTITION BY stock_code, country_top)
    QUALIFY allowed_profit >= max(allowed_profit) OVER series - 1e-9
)
SELECT stock_code, country_top, current_price, lowest_allowed, highest_allowed, recommended_price, predicted_qty,
    predicted_profit, current_profit
FROM tied
QUALIFY i = min(i) OVER (PARTITION BY stock_code, country_top)
