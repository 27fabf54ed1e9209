SELECT
    source, user_id, merchant_id, coupon_id, date_received, date_used,
    distance, is_threshold, discount_rate, min_spend, distance_unknown,
    month(date_received)::INTEGER AS received_month, month(date_used)::INTEGER AS used_month
FROM cleaned_rows
