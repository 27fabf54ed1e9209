SELECT fold, label_start, receipts.*
FROM receipts
JOIN fold_dates ON date_received >= history_start AND date_received < label_start
