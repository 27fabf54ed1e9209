SELECT user_id, merchant_id, coupon_id, date_received, date_used
FROM receipts
WHERE date_received BETWEEN DATE '2016-03-02' AND DATE '2016-05-15'
