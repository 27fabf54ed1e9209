SELECT
    run_name, count(auc) AS coupons, count(coupon_id) - count(auc) AS skipped_coupons,
    avg(auc) AS mean_auc
FROM (SELECT DISTINCT run_name FROM holdout_scores)
LEFT JOIN coupon_rank_sums USING (run_name)
GROUP BY run_name
