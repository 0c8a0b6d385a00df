-- uses: split_panel
SELECT count(*) AS panel_rows, count(DISTINCT stock_code) AS skus, count(*) FILTER (NOT is_holdout) AS train_rows,
    count(*) FILTER (is_holdout) AS holdout_rows, count(DISTINCT (stock_code, country_top)) AS recommendations
FROM split_panel
