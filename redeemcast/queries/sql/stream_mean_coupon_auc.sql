SELECT
    run_name, sum(positives + negatives)::BIGINT AS receipts,
    count(auc) AS coupons, avg(auc) AS mean_auc
FROM coupon_rank_sums
GROUP BY run_name
