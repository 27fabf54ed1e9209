SELECT DISTINCT
    user_id, h_user_received, h_user_used, h_user_used_share, h_user_coupons,
    h_user_redeemed_coupons, h_user_gap_min, h_user_gap_mean, h_user_rate_max, h_user_rate_mean,
    h_user_unused, h_user_distance_min, h_user_distance_max, h_user_distance_mean,
    h_user_rate_min
FROM receipts_with_features
WHERE fold = 'train'
