SELECT DISTINCT
    user_id, coupon_id, h_user_coupon_received, h_user_coupon_redeemed,
    h_user_coupon_redeemed_share
FROM receipts_with_features
WHERE fold = 'train'
