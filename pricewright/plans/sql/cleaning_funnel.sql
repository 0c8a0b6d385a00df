-- uses: line_outcomes, prepare_panel
SELECT country, outcome, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT stock_code) AS skus
FROM (
    SELECT *,
        CASE
            WHEN line_outcome <> 'kept' THEN line_outcome
            WHEN invoice_date IS NULL THEN 'undated'
            WHEN stock_code IN (SELECT stock_code FROM prepare_panel) THEN 'used'
            ELSE 'sparse_sku'
        END AS outcome
    FROM line_outcomes
)
GROUP BY country, outcome
