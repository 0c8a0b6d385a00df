-- uses: backtest_detail
SELECT *, sum(profit_uplift) OVER (PARTITION BY country_top ORDER BY week_start) AS cumulative_uplift
FROM (
    SELECT country_top, date_trunc('week', sale_date)::DATE AS week_start, count(DISTINCT sale_date) AS holdout_days,
        count(*) AS holdout_rows, sum(base_profit) AS baseline_profit_total,
        sum(reco_profit) AS recommended_profit_total, sum(reco_profit) - sum(base_profit) AS profit_uplift,
        CASE WHEN sum(base_profit) > 0 THEN sum(reco_profit) / sum(base_profit) - 1 END AS uplift_pct_vs_baseline
    FROM backtest_detail
    GROUP BY country_top, week_start
)
