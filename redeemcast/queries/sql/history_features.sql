SELECT
    user_id, merchant_id, coupon_id, date_received, h_user_received, h_user_used,
    h_user_used_share, h_user_coupons, h_user_redeemed_coupons, h_user_gap_min, h_user_gap_mean,
    h_user_rate_max, h_user_rate_mean, h_coupon_received, h_coupon_redeemed,
    h_coupon_unredeemed_share, h_coupon_unredeemed, h_coupon_gap_mean, h_merchant_received,
    h_merchant_users, h_merchant_redeemed, h_merchant_redeemed_share, h_merchant_unredeemed,
    h_merchant_unredeemed_dup, h_merchant_coupons, h_merchant_redeemed_coupons,
    h_merchant_coupons_per_redeemed, h_merchant_users_dup, h_merchant_distance_min,
    h_merchant_distance_max, h_merchant_distance_mean, h_merchant_distance_median,
    h_merchant_rate_mean, h_merchant_rate_min, h_merchant_rate_max, h_merchant_gap_mean,
    h_merchant_gap_min, h_user_merchant_received, h_user_merchant_redeemed,
    h_user_merchant_redeemed_share, h_user_coupon_received, h_user_coupon_redeemed,
    h_user_coupon_redeemed_share, h_merchant_coupon_received, h_merchant_coupon_redeemed,
    h_merchant_coupon_redeemed_share
FROM receipts_with_features
WHERE fold = 'train'
