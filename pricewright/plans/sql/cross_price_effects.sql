-- uses: clean_invoice_lines, prepare_panel, price_outlier_days
WITH items AS (
    SELECT DISTINCT invoice_no, stock_code FROM clean_invoice_lines
    WHERE invoice_no <> 'nan' AND stock_code IN (SELECT stock_code FROM prepare_panel)
), companions AS (
    SELECT a.stock_code, b.stock_code AS companion_code,
        row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code)::INT AS companion_rank,
        count(*) AS shared_baskets
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code
    QUALIFY companion_rank <= 5
), plausible AS (
    FROM prepare_panel ANTI JOIN price_outlier_days USING (stock_code, country_top, sale_date)
), centred AS (
    SELECT c.stock_code, companion_code, a.log_qty - avg(a.log_qty) OVER market AS y,
        a.log_price - avg(a.log_price) OVER market AS x, b.log_price - avg(b.log_price) OVER market AS z
    FROM companions c
    JOIN plausible a ON a.stock_code = c.stock_code
    JOIN plausible b ON b.stock_code = companion_code AND b.country_top = a.country_top AND b.sale_date = a.sale_date
    WINDOW market AS (PARTITION BY c.stock_code, companion_code, a.country_top)
), sums AS (
    SELECT stock_code, companion_code, count(*) AS n,
        sum(x * x) AS xx, sum(z * z) AS zz, sum(x * z) AS xz, sum(x * y) AS xy, sum(z * y) AS zy,
        CASE WHEN n >= 60 AND least(xx, zz) >= 1e-6 AND xz * xz <= 0.999 * xx * zz THEN xx * zz - xz * xz END AS det
    FROM centred GROUP BY stock_code, companion_code
)
SELECT companions.*, coalesce(n, 0) AS observations,
    (xy * zz - zy * xz) / det AS own_elasticity, (zy * xx - xy * xz) / det AS cross_elasticity
FROM companions LEFT JOIN sums USING (stock_code, companion_code)
