SELECT
    fold, merchant_id,
    count(*) AS received,
    count(*) FILTER (label = 1) AS redeemed,
    count(DISTINCT user_id) AS users,
    count(DISTINCT coupon_id) AS coupons,
    count(DISTINCT coupon_id) FILTER (label = 1) AS redeemed_coupons,
    min(gap_days) FILTER (label = 1) AS gap_min,
    avg(gap_days) FILTER (label = 1) AS gap_mean,
    min(discount_rate) FILTER (label = 1) AS rate_min,
    max(discount_rate) FILTER (label = 1) AS rate_max,
    avg(discount_rate) FILTER (label = 1) AS rate_mean,
    CASE WHEN count(*) FILTER (label = 1 AND distance = -1) = 0
        THEN list(distance::DOUBLE) FILTER (label = 1) END AS distances
FROM known_history
GROUP BY fold, merchant_id
