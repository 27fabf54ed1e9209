WITH logged AS (SELECT * FROM coupon_log UNION ALL BY NAME SELECT * FROM scoring_log)
SELECT l.* REPLACE (if(r.update_id IS NULL, l.date_used, r.date_used) AS date_used)
FROM logged l
LEFT JOIN standing_reports r USING (user_id, coupon_id, date_received)
UNION ALL
SELECT user_id, merchant_id, coupon_id, discount_spec, distance, date_received, date_used
FROM standing_reports
ANTI JOIN logged USING (user_id, coupon_id, date_received)
