SELECT
    user_id, merchant_id, coupon_id, date_received, bought_on AS date_used,
    coalesce(bought_on - date_received <= 15, false)::INTEGER AS label
FROM scoring_receipts
LEFT JOIN reported_purchases USING (user_id, coupon_id, received_ymd)
