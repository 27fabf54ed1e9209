SELECT
    snapshot_date, merchant_id, count(*) AS received,
    count(DISTINCT user_id) AS users, count(DISTINCT coupon_id) AS coupons,
    count(*) FILTER (label = 1 AND date_used < snapshot_date) AS redeemed,
    redeemed / received AS redeemed_share
FROM receipts
JOIN (SELECT DATE '2016-03-16' + 15 * unnest(range(8))::INTEGER AS snapshot_date)
    ON date_received >= snapshot_date - 75 AND date_received < snapshot_date
GROUP BY snapshot_date, merchant_id
