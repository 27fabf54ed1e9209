SELECT fold, user_id, merchant_id, coupon_id, date_received, date_used
FROM labelled_rows
JOIN fold_dates ON date_used >= middle_start AND date_used < label_start
