SELECT
    user_id, merchant_id, coupon_id, date_received,
    coalesce(received, 0) AS merchant_received, coalesce(gap_mean, -1) AS merchant_gap_mean
FROM scoring_receipts
LEFT JOIN (
    SELECT merchant_id, count(*) AS received, avg(gap_days) FILTER (label = 1) AS gap_mean
    FROM receipts GROUP BY merchant_id
) USING (merchant_id)
