SELECT
    user_id, merchant_id, coupon_id, date_received, w_coupon_received, w_coupon_users,
    w_coupon_merchants
FROM receipts_with_window_features
WHERE fold = 'train'
