SELECT
    user_id, merchant_id, coupon_id, date_received,
    (isodow(date_received) - 1)::INTEGER AS weekday,
    (dayname(date_received) IN ('Saturday', 'Sunday'))::INTEGER AS is_weekend
FROM receipts
