SELECT
    user_id, merchant_id, coupon_id, date_received, discount_rate, w_user_rate_received,
    w_user_rate_coupons
FROM receipts_with_window_features
WHERE fold = 'train'
