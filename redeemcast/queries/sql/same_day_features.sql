SELECT
    user_id, merchant_id, coupon_id, date_received, w_user_received_dup,
    w_user_coupon_received_dup, w_user_day_received, w_user_coupon_day_received,
    w_user_coupon_day_repeat
FROM receipts_with_window_features
WHERE fold = 'train'
