WITH future AS (SELECT * FROM history_receipts WHERE date_used >= label_start)
SELECT
    fold,
    (SELECT count(date_used) FROM history_receipts h WHERE h.fold = f.fold) AS history_purchases,
    (SELECT count(*) FROM future WHERE future.fold = f.fold) AS future_purchases,
    (SELECT count(*) FROM future WHERE future.fold = f.fold AND label = 1) AS future_redemptions,
    (SELECT count(*) FROM label_receipts l WHERE l.fold = f.fold) AS label_receipts,
    (
        SELECT count(*) FROM label_receipts l SEMI JOIN future USING (fold, user_id)
        WHERE l.fold = f.fold
    ) AS exposed_by_user,
    (
        SELECT count(*)
        FROM label_receipts l
        SEMI JOIN (SELECT * FROM future WHERE label = 1) USING (fold, merchant_id)
        WHERE l.fold = f.fold
    ) AS exposed_by_merchant
FROM fold_dates f
WHERE fold IN ('train', 'validate')
