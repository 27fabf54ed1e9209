SELECT
    merchant_id, count(DISTINCT user_id) AS users,
    count(DISTINCT coupon_id) FILTER (label = 1) AS redeemed_coupons
FROM receipts
GROUP BY merchant_id
