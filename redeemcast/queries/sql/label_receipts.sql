SELECT fold, label_start, receipts.*
FROM receipts
JOIN fold_dates ON date_received BETWEEN label_start AND label_end
UNION ALL BY NAME
SELECT 'test' AS fold, * EXCLUDE (label) FROM scoring_receipts
