-- uses: prepare_panel
SELECT *, max(sale_date) OVER () - 56 AS cutoff_date, sale_date > max(sale_date) OVER () - 56 AS is_holdout
FROM prepare_panel
