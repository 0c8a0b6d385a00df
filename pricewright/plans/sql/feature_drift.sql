-- uses: split_panel
WITH features(feature) AS (
    VALUES ('log_price'), ('rolling_qty_7'), ('rolling_price_7'), ('rolling_price_change_7'), ('dow'), ('month'),
        ('is_weekend'), ('log_qty')
), observed AS (
    SELECT feature, value, is_holdout
    FROM split_panel
    UNPIVOT (value FOR feature IN (
        log_price, rolling_qty_7, rolling_price_7, rolling_price_change_7, dow, month, is_weekend, log_qty
    ))
), gaps AS (
    SELECT feature,
        sum(held) OVER up_to / nullif(sum(held) OVER whole, 0)
            - sum(trained) OVER up_to / nullif(sum(trained) OVER whole, 0) AS gap
    FROM (
        SELECT feature, round(value, 9) AS level, sum(is_holdout::INT) AS held, sum((NOT is_holdout)::INT) AS trained
        FROM observed
        GROUP BY feature, level
    )
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY level)
), moments AS (
    SELECT feature, avg(value) FILTER (NOT is_holdout) AS train_mean, avg(value) FILTER (is_holdout) AS holdout_mean,
        stddev_pop(value) FILTER (NOT is_holdout) AS train_sd,
        CASE WHEN train_sd >= 1e-9 THEN (holdout_mean - train_mean) / train_sd END AS mean_shift
    FROM observed
    GROUP BY feature
)
FROM features
LEFT JOIN moments USING (feature)
LEFT JOIN (SELECT feature, max(abs(gap)) AS ks_distance FROM gaps GROUP BY feature) USING (feature)
