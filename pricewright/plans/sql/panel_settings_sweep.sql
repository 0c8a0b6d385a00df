-- uses: bucketed_lines
WITH cases AS (
    FROM (VALUES (3), (5), (10)) a(top_countries), (VALUES (20), (60), (120)) b(min_obs),
        (VALUES (4), (8), (12)) c(holdout_weeks)
), days AS (
    SELECT top_countries, stock_code, CASE WHEN line_rank <= top_countries THEN country ELSE 'Other' END AS market,
        sale_date, sum(quantity) AS qty, count(*) OVER (PARTITION BY top_countries, stock_code) AS observations
    FROM bucketed_lines, (SELECT DISTINCT top_countries FROM cases)
    WHERE sale_date IS NOT NULL
    GROUP BY top_countries, stock_code, market, sale_date
), panels AS (
    SELECT cases.*, stock_code, market, sale_date, qty,
        max(sale_date) OVER (PARTITION BY cases.top_countries, min_obs) - 7 * holdout_weeks AS cutoff
    FROM cases LEFT JOIN days ON days.top_countries = cases.top_countries AND observations >= min_obs
)
SELECT top_countries, min_obs, holdout_weeks, count(qty) AS panel_rows, count(DISTINCT stock_code) AS skus,
    count(DISTINCT (stock_code, market)) FILTER (qty IS NOT NULL) AS series_count,
    coalesce(sum(qty), 0)::BIGINT AS units, max(cutoff) AS cutoff_date,
    count(*) FILTER (sale_date <= cutoff) AS train_rows, count(*) FILTER (sale_date > cutoff) AS holdout_rows
FROM panels
GROUP BY top_countries, min_obs, holdout_weeks
