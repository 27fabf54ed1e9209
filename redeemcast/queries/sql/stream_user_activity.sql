SELECT
    user_id, count(*) AS received,
    sum(is_threshold)::BIGINT AS threshold_received,
    sum(1 - is_threshold)::BIGINT AS plain_received,
    count(DISTINCT coupon_id) AS coupons,
    min(date_received) AS first_day, max(date_received) AS last_day
FROM scoring_receipts
GROUP BY user_id
