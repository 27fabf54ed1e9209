SELECT
    fold, user_id, coupon_id, received_ymd AS date_received,
    distance, is_threshold, discount_rate, min_spend, distance_unknown, label
FROM label_receipts
WHERE fold IN ('train', 'validate')
