SELECT fold, window_role, user_id, merchant_id, coupon_id, date_received, date_used
FROM (
    SELECT 'history' AS window_role, * FROM history_receipts
    UNION ALL BY NAME
    SELECT 'label' AS window_role, * FROM label_receipts
)
WHERE fold IN ('train', 'validate', 'test')
