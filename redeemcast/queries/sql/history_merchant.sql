SELECT DISTINCT
    merchant_id, h_merchant_received, h_merchant_users, h_merchant_redeemed,
    h_merchant_redeemed_share, h_merchant_unredeemed, h_merchant_unredeemed_dup,
    h_merchant_coupons, h_merchant_redeemed_coupons, h_merchant_coupons_per_redeemed,
    h_merchant_users_dup, h_merchant_distance_min, h_merchant_distance_max,
    h_merchant_distance_mean, h_merchant_distance_median, h_merchant_rate_mean,
    h_merchant_rate_min, h_merchant_rate_max, h_merchant_gap_mean, h_merchant_gap_min
FROM receipts_with_features
WHERE fold = 'train'
