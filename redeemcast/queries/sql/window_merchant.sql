SELECT
    user_id, merchant_id, coupon_id, date_received, w_merchant_received, w_merchant_threshold,
    w_merchant_plain, w_merchant_plain_share, w_merchant_threshold_share
FROM receipts_with_window_features
WHERE fold = 'train'
