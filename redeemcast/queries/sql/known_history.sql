-- Each fold's history, and the train fold's once more as it was known when its labels began.
SELECT * FROM history_receipts
UNION ALL
SELECT * REPLACE (
    'train as of' AS fold,
    CASE WHEN date_used < label_start THEN date_used END AS date_used,
    CASE WHEN date_used < label_start THEN label ELSE 0 END AS label
)
FROM history_receipts
WHERE fold = 'train'
