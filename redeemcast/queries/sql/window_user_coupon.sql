SELECT
    user_id, merchant_id, coupon_id, date_received, w_user_coupon_received,
    w_user_coupon_is_first, w_user_coupon_is_last
FROM receipts_with_window_features
WHERE fold = 'train'
