SELECT DISTINCT
    merchant_id, coupon_id, h_merchant_coupon_received, h_merchant_coupon_redeemed,
    h_merchant_coupon_redeemed_share
FROM receipts_with_features
WHERE fold = 'train'
