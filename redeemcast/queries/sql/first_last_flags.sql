SELECT
    user_id, merchant_id, coupon_id, date_received,
    (rank() OVER (PARTITION BY user_id ORDER BY date_received) = 1)::INTEGER AS is_first,
    (rank() OVER (PARTITION BY user_id ORDER BY date_received DESC) = 1)::INTEGER AS is_last
FROM receipts
