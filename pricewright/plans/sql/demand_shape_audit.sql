-- uses: profit_curves, grid_winners
WITH points AS (
    SELECT stock_code, country_top, c.grid_idx, c.pred_qty, c.grid_idx = w.grid_idx AS wins,
        c.pred_qty - lag(c.pred_qty) OVER curve AS rise, c.pred_qty - min(c.pred_qty) OVER curve AS above_cheaper
    FROM profit_curves c JOIN grid_winners w USING (stock_code, country_top)
    WINDOW curve AS (PARTITION BY stock_code, country_top ORDER BY c.grid_idx)
), shapes AS (
    SELECT country_top, bool_or(rise > 1e-9) AS rises, max(pred_qty) - min(pred_qty) <= 1e-9 AS is_flat,
        bool_or(wins AND above_cheaper > 1e-9) AS wins_on_rise,
        bool_or(wins AND grid_idx = 24 AND abs(rise) <= 1e-9) AS wins_on_tail
    FROM points
    GROUP BY stock_code, country_top
)
SELECT country_top, count(*) AS series_count, count(*) FILTER (rises) AS rising, count(*) FILTER (is_flat) AS flat,
    count(*) FILTER (wins_on_rise) AS on_rise, count(*) FILTER (wins_on_tail) AS on_flat_tail
FROM shapes
GROUP BY country_top
