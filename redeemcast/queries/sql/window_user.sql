SELECT
    user_id, merchant_id, coupon_id, date_received, w_user_received, w_user_is_first,
    w_user_is_last, w_user_plain, w_user_threshold, w_user_plain_share, w_user_threshold_share
FROM receipts_with_window_features
WHERE fold = 'train'
