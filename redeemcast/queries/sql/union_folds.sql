SELECT fold, user_id, merchant_id, coupon_id, date_received, label
FROM label_receipts
WHERE fold IN ('train', 'validate')
