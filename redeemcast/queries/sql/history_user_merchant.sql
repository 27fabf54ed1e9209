SELECT DISTINCT
    user_id, merchant_id, h_user_merchant_received, h_user_merchant_redeemed,
    h_user_merchant_redeemed_share
FROM receipts_with_features
WHERE fold = 'train'
