-- Every leaf of the saved model, with the interval of each numeric feature and the markets that lead to it.
WITH RECURSIVE walks AS (
    SELECT tree_id, nodes[1] AS node, []::STRUCT(feature VARCHAR, threshold DOUBLE, went_left BOOLEAN)[] AS steps
    FROM demand_trees
    UNION ALL
    SELECT tree_id, nodes[1 + CASE WHEN went_left THEN node.left_node ELSE node.right_node END],
        list_append(steps, {feature: node.feature, threshold: node.threshold, went_left: went_left})
    FROM walks JOIN demand_trees USING (tree_id), (VALUES (true), (false)) sides(went_left)
    WHERE node.feature IS NOT NULL
)
SELECT node.leaf_value,
    ['log_price', 'rolling_qty_7', 'rolling_price_7', 'rolling_price_change_7', 'dow', 'month', 'is_weekend'] AS names,
    [coalesce(list_max([s.threshold FOR s IN steps IF s.feature = name AND NOT s.went_left]), '-inf'::DOUBLE)
        FOR name IN names] AS above,
    [coalesce(list_min([s.threshold FOR s IN steps IF s.feature = name AND s.went_left]), 'inf'::DOUBLE)
        FOR name IN names] AS up_to,
    [s FOR s IN steps IF starts_with(s.feature, 'country_top=')] AS market_steps
FROM walks
WHERE node.feature IS NULL
