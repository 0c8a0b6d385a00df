-- uses: kept_lines
SELECT *, (sum(line_count) OVER (PARTITION BY country_top))::BIGINT AS market_lines
FROM (
    SELECT *, CASE WHEN line_rank <= 5 THEN country ELSE 'Other' END AS country_top
    FROM (
        SELECT country, count(*) AS line_count, (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS line_rank
        FROM kept_lines
        GROUP BY country
    )
)
