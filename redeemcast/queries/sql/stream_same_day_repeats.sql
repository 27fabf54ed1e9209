SELECT user_id, coupon_id, date_received, count(*) AS received
FROM receipts
GROUP BY ALL
HAVING received >= 2
