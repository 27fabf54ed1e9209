SELECT
    fold,
    (SELECT count(*) FROM history_receipts h WHERE h.fold = f.fold) AS history_receipts,
    (SELECT count(*) FROM label_receipts l WHERE l.fold = f.fold) AS label_receipts,
    CASE WHEN fold <> 'test'
        THEN (SELECT count(*) FROM label_receipts l WHERE l.fold = f.fold AND label = 1)
    END AS positives,
    (
        SELECT count(*) FROM label_receipts l ANTI JOIN history_receipts USING (fold, user_id)
        WHERE l.fold = f.fold
    ) AS new_user_receipts,
    (
        SELECT count(*) FROM label_receipts l ANTI JOIN history_receipts USING (fold, merchant_id)
        WHERE l.fold = f.fold
    ) AS new_merchant_receipts,
    (
        SELECT count(*) FROM label_receipts l ANTI JOIN history_receipts USING (fold, coupon_id)
        WHERE l.fold = f.fold
    ) AS new_coupon_receipts
FROM fold_dates f
WHERE fold IN ('train', 'validate', 'test')
