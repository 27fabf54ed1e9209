SELECT DISTINCT user_id, merchant_id FROM receipts
