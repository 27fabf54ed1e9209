SELECT merchant_id, coupon_id, count(*) AS received FROM receipts GROUP BY ALL
