-- Every label-window receipt of every fold, with all history, window and calendar features.
WITH targets AS (
    SELECT * FROM receipts_with_window_features
    UNION ALL
    SELECT * REPLACE ('train as of' AS fold) FROM receipts_with_window_features WHERE fold = 'train'
),
coupons AS (
    SELECT
        fold, coupon_id, count(*) AS received, sum(label)::BIGINT AS redeemed,
        avg(gap_days) FILTER (label = 1) AS gap_mean
    FROM known_history GROUP BY ALL
),
user_merchants AS (
    SELECT fold, user_id, merchant_id, count(*) AS received, sum(label)::BIGINT AS redeemed
    FROM known_history GROUP BY ALL
),
user_coupons AS (
    SELECT fold, user_id, coupon_id, count(*) AS received, sum(label)::BIGINT AS redeemed
    FROM known_history GROUP BY ALL
),
merchant_coupons AS (
    SELECT fold, merchant_id, coupon_id, count(*) AS received, sum(label)::BIGINT AS redeemed
    FROM known_history GROUP BY ALL
)
SELECT
    targets.*,
    coalesce(u.received, 0) AS h_user_received,
    coalesce(u.used, 0) AS h_user_used,
    coalesce(u.received - u.used, 0) AS h_user_unused,
    coalesce(u.used / u.received, 0) AS h_user_used_share,
    coalesce(u.coupons, 0) AS h_user_coupons,
    coalesce(u.redeemed_coupons, 0) AS h_user_redeemed_coupons,
    coalesce(u.gap_min, -1) AS h_user_gap_min,
    coalesce(u.gap_mean, -1) AS h_user_gap_mean,
    coalesce(u.rate_min, -1) AS h_user_rate_min,
    coalesce(u.rate_max, -1) AS h_user_rate_max,
    coalesce(u.rate_mean, -1) AS h_user_rate_mean,
    coalesce(list_min(u.distances), -1) AS h_user_distance_min,
    coalesce(list_max(u.distances), -1) AS h_user_distance_max,
    coalesce(list_avg(u.distances), -1) AS h_user_distance_mean,
    coalesce(c.received, 0) AS h_coupon_received,
    coalesce(c.redeemed, 0) AS h_coupon_redeemed,
    coalesce(c.received - c.redeemed, 0) AS h_coupon_unredeemed,
    coalesce(c.redeemed / c.received, 0) AS h_coupon_redeemed_share,
    coalesce((c.received - c.redeemed) / c.received, 0) AS h_coupon_unredeemed_share,
    coalesce(c.gap_mean, -1) AS h_coupon_gap_mean,
    coalesce(m.received, 0) AS h_merchant_received,
    coalesce(m.users, 0) AS h_merchant_users,
    coalesce(m.users, 0) AS h_merchant_users_dup,
    coalesce(m.redeemed, 0) AS h_merchant_redeemed,
    coalesce(m.redeemed / m.received, 0) AS h_merchant_redeemed_share,
    coalesce(m.received - m.redeemed, 0) AS h_merchant_unredeemed,
    coalesce(m.received - m.redeemed, 0) AS h_merchant_unredeemed_dup,
    coalesce((m.received - m.redeemed) / m.received, 0) AS h_merchant_unredeemed_share,
    coalesce(m.coupons, 0) AS h_merchant_coupons,
    coalesce(m.redeemed_coupons, 0) AS h_merchant_redeemed_coupons,
    coalesce(m.coupons / nullif(m.redeemed_coupons, 0), 0) AS h_merchant_coupons_per_redeemed,
    coalesce(m.redeemed_coupons / m.coupons, 0) AS h_merchant_redeemed_coupon_share,
    coalesce(list_min(m.distances), -1)::INTEGER AS h_merchant_distance_min,
    coalesce(list_max(m.distances), -1)::INTEGER AS h_merchant_distance_max,
    coalesce(list_avg(m.distances), -1) AS h_merchant_distance_mean,
    coalesce(list_median(m.distances), -1) AS h_merchant_distance_median,
    coalesce(m.rate_mean, 0) AS h_merchant_rate_mean,
    coalesce(m.rate_min, 0) AS h_merchant_rate_min,
    coalesce(m.rate_max, 0) AS h_merchant_rate_max,
    coalesce(m.gap_mean, 0) AS h_merchant_gap_mean,
    coalesce(m.gap_min, 0) AS h_merchant_gap_min,
    coalesce(um.received, 0) AS h_user_merchant_received,
    coalesce(um.redeemed, 0) AS h_user_merchant_redeemed,
    coalesce(um.redeemed / um.received, 0) AS h_user_merchant_redeemed_share,
    coalesce(uc.received, 0) AS h_user_coupon_received,
    coalesce(uc.redeemed, 0) AS h_user_coupon_redeemed,
    coalesce(uc.redeemed / uc.received, 0) AS h_user_coupon_redeemed_share,
    coalesce(mc.received, 0) AS h_merchant_coupon_received,
    coalesce(mc.redeemed, 0) AS h_merchant_coupon_redeemed,
    coalesce(mc.redeemed / mc.received, 0) AS h_merchant_coupon_redeemed_share
FROM targets
LEFT JOIN user_histories u USING (fold, user_id)
LEFT JOIN coupons c USING (fold, coupon_id)
LEFT JOIN merchant_histories m USING (fold, merchant_id)
LEFT JOIN user_merchants um USING (fold, user_id, merchant_id)
LEFT JOIN user_coupons uc USING (fold, user_id, coupon_id)
LEFT JOIN merchant_coupons mc USING (fold, merchant_id, coupon_id)
