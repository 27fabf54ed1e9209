SELECT user_id, merchant_id, coupon_id, date_received, gap_days FROM receipts
