-- uses: line_outcomes
SELECT loaded_at::DATE AS load_date, line_outcome AS outcome, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) FILTER (loaded_at - INTERVAL 24 HOUR > invoice_date) AS late_lines
FROM line_outcomes
GROUP BY load_date, line_outcome
