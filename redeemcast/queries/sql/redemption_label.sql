SELECT user_id, merchant_id, coupon_id, date_received, date_used, gap_days, label
FROM labelled_rows
