-- uses: split_panel, score_saved_model
SELECT segment_type, segment, count(*) AS holdout_rows, avg(abs(residual)) AS mae_log,
    sqrt(avg(residual ^ 2)) AS rmse_log, avg(-residual) AS bias_log, sum(abs(pred_qty - qty)) / sum(qty) AS wape
FROM (
    SELECT unnest(['all', 'market', 'weekday', 'sku']) AS segment_type,
        unnest(['all', country_top, dow::VARCHAR, stock_code]) AS segment, qty, pred_qty, residual
    FROM split_panel JOIN score_saved_model USING (stock_code, country_top, sale_date, qty)
    WHERE is_holdout
)
GROUP BY segment_type, segment
