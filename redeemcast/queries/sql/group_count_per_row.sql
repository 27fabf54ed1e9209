SELECT
    user_id, merchant_id, coupon_id, date_received, discount_rate,
    count(discount_rate) OVER (PARTITION BY merchant_id, discount_rate) AS received
FROM receipts
