SELECT
    user_id, merchant_id, coupon_id, date_received, constant_one, w_user_received,
    w_user_is_first, w_user_is_last, w_user_plain, w_user_threshold, w_merchant_received,
    w_merchant_threshold, w_merchant_plain, w_merchant_plain_share, w_merchant_threshold_share,
    w_coupon_received, w_rate_received, w_user_merchant_received, w_user_merchant_is_first,
    w_user_merchant_is_last, w_user_merchant_plain, w_user_merchant_threshold,
    w_user_coupon_received, w_user_coupon_is_first, w_user_coupon_is_last, w_user_rate_received
FROM receipts_with_window_features
WHERE fold = 'train'
