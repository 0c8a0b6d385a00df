-- uses: backtest_detail
SELECT count(DISTINCT sale_date) AS holdout_days, count(*) AS holdout_rows,
    coalesce(sum(base_profit), 0) AS baseline_profit_total, coalesce(sum(reco_profit), 0) AS recommended_profit_total,
    coalesce(sum(reco_profit) - sum(base_profit), 0) AS profit_uplift,
    CASE WHEN sum(base_profit) > 0 THEN sum(reco_profit) / sum(base_profit) - 1 END AS uplift_pct_vs_baseline
FROM backtest_detail
