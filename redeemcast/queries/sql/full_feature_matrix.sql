SELECT
    fold, user_id, coupon_id, received_ymd AS date_received,
    distance, is_threshold, discount_rate, min_spend, distance_unknown,
    [
        h_user_received, h_user_used, h_user_used_share, h_user_coupons,
        h_user_redeemed_coupons, h_user_gap_min, h_user_gap_mean, h_user_rate_max,
        h_user_rate_mean, h_coupon_received, h_coupon_redeemed, h_coupon_unredeemed_share,
        h_coupon_unredeemed, h_coupon_gap_mean, h_merchant_received, h_merchant_users,
        h_merchant_redeemed, h_merchant_redeemed_share, h_merchant_unredeemed,
        h_merchant_coupons, h_merchant_redeemed_coupons, h_merchant_coupons_per_redeemed,
        h_merchant_distance_min, h_merchant_distance_max, h_merchant_distance_mean,
        h_merchant_distance_median, h_merchant_rate_mean, h_merchant_rate_min,
        h_merchant_rate_max, h_merchant_gap_mean, h_merchant_gap_min, h_user_merchant_received,
        h_user_merchant_redeemed, h_user_merchant_redeemed_share, h_user_coupon_received,
        h_user_coupon_redeemed, h_user_coupon_redeemed_share, h_merchant_coupon_received,
        h_merchant_coupon_redeemed, h_merchant_coupon_redeemed_share
    ]::DOUBLE[] AS h_values,
    [
        w_user_received, w_user_is_first, w_user_is_last, w_user_plain, w_user_threshold,
        w_merchant_received, w_merchant_threshold, w_merchant_plain, w_merchant_plain_share,
        w_merchant_threshold_share, w_coupon_received, w_rate_received,
        w_user_merchant_received, w_user_merchant_is_first, w_user_merchant_is_last,
        w_user_merchant_plain, w_user_merchant_threshold, w_user_coupon_received,
        w_user_coupon_is_first, w_user_coupon_is_last, w_user_rate_received,
        w_user_day_received, w_user_coupon_day_received, w_user_coupon_day_repeat
    ]::DOUBLE[] AS w_values,
    weekday, is_weekend, weekday_0, weekday_1, weekday_2, weekday_3, weekday_4, weekday_5,
    weekday_6, received_month, h_user_unused, h_user_distance_min, h_user_distance_max,
    h_user_distance_mean, h_user_rate_min, h_coupon_redeemed_share, h_merchant_unredeemed_share,
    h_merchant_redeemed_coupon_share, w_user_plain_share, w_user_threshold_share,
    w_coupon_users, w_coupon_merchants, w_rate_coupons, w_rate_merchants,
    w_user_merchant_plain_share, w_user_merchant_threshold_share, w_user_rate_coupons, label
FROM receipts_with_features
WHERE fold IN ('train', 'validate', 'test')
