SELECT DISTINCT
    coupon_id, h_coupon_received, h_coupon_redeemed, h_coupon_unredeemed_share,
    h_coupon_unredeemed, h_coupon_gap_mean, h_coupon_redeemed_share
FROM receipts_with_features
WHERE fold = 'train'
