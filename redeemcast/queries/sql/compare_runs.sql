SELECT
    a.run_name AS run_a, b.run_name AS run_b, count(*) AS coupons,
    avg(a.auc) AS mean_auc_a, avg(b.auc) AS mean_auc_b,
    count(*) FILTER (a.auc - b.auc >= 1e-9) AS wins_a,
    count(*) FILTER (b.auc - a.auc >= 1e-9) AS wins_b,
    coupons - wins_a - wins_b AS ties
FROM auc_per_coupon a
JOIN auc_per_coupon b ON a.coupon_id = b.coupon_id AND a.run_name < b.run_name
GROUP BY run_a, run_b
