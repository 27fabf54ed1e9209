SELECT
    user_id, merchant_id, coupon_id, date_received, discount_rate, w_rate_received,
    w_rate_coupons, w_rate_merchants
FROM receipts_with_window_features
WHERE fold = 'train'
