SELECT
    user_id, merchant_id, coupon_id, date_received, w_user_merchant_received,
    w_user_merchant_is_first, w_user_merchant_is_last, w_user_merchant_plain,
    w_user_merchant_threshold, w_user_merchant_plain_share, w_user_merchant_threshold_share
FROM receipts_with_window_features
WHERE fold = 'train'
