-- uses: backtest_detail
SELECT country_top, count(*) AS series_count, count(*) FILTER (uplift > 1e-9) AS gainers,
    count(*) FILTER (uplift < -1e-9) AS losers, quantile_cont(uplift, 0.05) AS p05, quantile_cont(uplift, 0.25) AS p25,
    quantile_cont(uplift, 0.5) AS p50, quantile_cont(uplift, 0.75) AS p75, quantile_cont(uplift, 0.95) AS p95,
    sum(uplift) FILTER (uplift > 1e-9 AND place <= 10) / sum(uplift) FILTER (uplift > 1e-9) AS top10_share
FROM (
    SELECT country_top, sum(reco_profit - base_profit) AS uplift,
        row_number() OVER (PARTITION BY country_top ORDER BY sum(reco_profit - base_profit) DESC) AS place
    FROM backtest_detail
    GROUP BY stock_code, country_top
)
GROUP BY country_top
