SELECT
    user_id, merchant_id, coupon_id, date_received,
    (count(*) OVER (PARTITION BY user_id, coupon_id, date_received) > 1)::INTEGER AS is_repeat
FROM receipts
